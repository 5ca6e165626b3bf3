-- Pairs of products that share three baskets.
-- uses: affinity.basket_contents
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY sku) AS n FROM basket_contents)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets, a.n AS baskets_a, b.n AS baskets_b,
       count(*) / a.n AS confidence_a_to_b, count(*) / b.n AS confidence_b_to_a,
       (SELECT count(DISTINCT basket) FROM basket_contents) * count(*) / (a.n * b.n) AS lift
FROM sized AS a JOIN sized AS b ON a.basket = b.basket AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.n, b.n
HAVING count(*) >= 3
