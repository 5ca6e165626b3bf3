-- Twenty iterations of PageRank over every pair of products in a basket.
-- uses: affinity.basket_contents
WITH RECURSIVE edges AS (
    SELECT a.sku AS source, b.sku AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.sku) AS share,
           count(DISTINCT a.sku) OVER () AS n
    FROM basket_contents AS a JOIN basket_contents AS b ON a.basket = b.basket AND a.sku <> b.sku
    GROUP BY a.sku, b.sku
), scores(iteration, sku, neighbours, score) AS (
    SELECT 0, source, count(*), 1 / max(n) FROM edges GROUP BY source
    UNION ALL
    SELECT iteration + 1, target, count(*), 0.15 / max(n) + 0.85 * sum(score * share)
    FROM scores JOIN edges ON source = sku
    WHERE iteration < 20
    GROUP BY iteration, target
)
SELECT sku, neighbours, score FROM scores WHERE iteration = 20
