-- The least-squares slope per category, after centring on each product's mean.
-- uses: model.categorized_lines
WITH observed AS (
    SELECT categoria, cd_sku, ln(sum(units)) AS y,
           ln(sum(revenue)::DOUBLE / sum(units * vl_full_price::DECIMAL(38, 4))::DOUBLE) AS x
    FROM categorized_lines
    WHERE kind = 'sale' AND day IS NOT NULL AND cd_sku IS NOT NULL
      AND vl_price > 0 AND vl_full_price > 0
    GROUP BY categoria, cd_sku, month
), centred AS (
    SELECT categoria, cd_sku, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy
    FROM observed
    WINDOW own AS (PARTITION BY cd_sku)
)
SELECT categoria, count(DISTINCT cd_sku) AS products, count(*) AS observations,
       if(sum(dx * dx) < 0.000001, NULL, sum(dx * dy) / sum(dx * dx)) AS elasticity
FROM centred
GROUP BY categoria
