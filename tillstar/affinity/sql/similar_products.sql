-- Pairs of products with three shared buyers and a Jaccard similarity of a tenth.
-- uses: model.lines
WITH bought AS (
    SELECT customer, cd_sku AS sku, count(*) OVER (PARTITION BY cd_sku) AS n
    FROM lines
    WHERE kind = 'sale' AND known AND cd_sku IS NOT NULL
    GROUP BY customer, cd_sku
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS shared_buyers,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM bought AS a JOIN bought AS b ON a.customer = b.customer AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.n, b.n
HAVING count(*) >= 3 AND 11 * count(*) >= a.n + b.n
