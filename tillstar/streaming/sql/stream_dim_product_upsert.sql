-- The product dimension of the history and the feed, beside that of the history.
-- uses: model.dim_product
WITH current AS (
    SELECT cd_sku AS sku,
           coalesce(max([lower(strip_accents(ds_category)), ds_category])
                        FILTER (ds_category IS NOT NULL), ['', 'Não Informada'])[2] AS categoria
    FROM (FROM sales_raw UNION ALL BY NAME FROM sales_feed)
    WHERE cd_sku IS NOT NULL
    GROUP BY cd_sku
)
SELECT sku, current.categoria,
       CASE WHEN loaded.categoria IS NULL THEN 'new'
            WHEN loaded.categoria <> current.categoria THEN 'changed' ELSE 'same' END AS status
FROM current LEFT JOIN dim_product AS loaded USING (sku)
