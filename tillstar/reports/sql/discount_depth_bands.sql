-- Priced sales by category and depth of markdown.
-- uses: model.categorized_lines
SELECT categoria,
       CASE WHEN vl_price > list_price THEN 'surcharge'
            WHEN vl_price = list_price THEN 'full'
            WHEN vl_price >= 0.9 * list_price::DECIMAL(30, 4) THEN 'to_10'
            WHEN vl_price >= 0.7 * list_price::DECIMAL(30, 4) THEN 'to_30'
            WHEN vl_price >= 0.5 * list_price::DECIMAL(30, 4) THEN 'to_50'
            ELSE 'over_50' END AS band,
       count(*) AS lines, sum(units)::BIGINT AS units, sum(revenue) AS revenue,
       sum(units * list_price::DECIMAL(38, 4)) AS list_revenue, sum(profit) AS gross_profit
FROM categorized_lines
WHERE kind = 'sale' AND cd_sku IS NOT NULL AND vl_price IS NOT NULL
GROUP BY 1, 2
