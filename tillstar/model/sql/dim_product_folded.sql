-- Products with codes merged. Lower case without accents stands in for the Unicode collation.
SELECT first(cd_sku ORDER BY id_item) AS sku,
       coalesce(max([lower(strip_accents(ds_category)), ds_category])
                    FILTER (ds_category IS NOT NULL), ['', 'Não Informada'])[2] AS categoria,
       1 AS nro_produtos
FROM sales_raw
WHERE cd_sku IS NOT NULL
GROUP BY lower(strip_accents(cd_sku))
