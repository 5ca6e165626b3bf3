-- Stores with spellings merged. Lower case without accents stands in for the Unicode collation.
SELECT min(id_item) AS first_id_item,
       first(ds_store ORDER BY id_item) AS loja,
       first(ds_province ORDER BY id_item) AS provincia,
       loja || ' - ' || provincia AS ident_loja,
       count(*) AS lines,
       count(DISTINCT [ds_store, ds_province]) AS spellings
FROM sales_raw
WHERE ds_store IS NOT NULL
GROUP BY lower(strip_accents(ds_store)), lower(strip_accents(ds_province))
