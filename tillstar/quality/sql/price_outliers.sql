-- Sales far from their product's lower median price.
-- uses: model.lines
WITH sales AS (
    SELECT id_item, cd_sku AS sku, vl_price AS price
    FROM lines
    WHERE kind = 'sale' AND cd_sku IS NOT NULL AND vl_price IS NOT NULL
), medians AS (
    SELECT sku, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM sales
    GROUP BY sku
    HAVING count(*) >= 5 AND median_price > 0
)
SELECT id_item, sku, price, median_price, if(price > median_price, 'high', 'low') AS direction
FROM sales JOIN medians USING (sku)
WHERE price > 4 * median_price::DECIMAL(30, 4) OR 4 * price::DECIMAL(30, 4) < median_price
