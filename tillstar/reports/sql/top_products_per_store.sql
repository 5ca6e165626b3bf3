-- The ten best products per store and year.
-- uses: reports.store_lines
WITH sold AS (
    SELECT year(day)::INT AS sales_year, store AS ident_loja, cd_sku AS sku,
           sum(units)::BIGINT AS units, coalesce(sum(revenue), 0) AS revenue
    FROM store_lines
    WHERE cd_sku IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT sales_year, ident_loja,
       (row_number() OVER (PARTITION BY sales_year, ident_loja ORDER BY revenue DESC, sku))::INT
           AS place,
       sku, units, revenue
FROM sold
QUALIFY place <= 10
