-- Frequent sets, grown one product at a time within the baskets that hold them.
-- uses: affinity.basket_contents
WITH RECURSIVE held(basket, skus, n) AS (
    SELECT basket, [sku], count(DISTINCT basket) OVER () FROM basket_contents
    UNION ALL
    SELECT basket, list_append(skus, sku), n
    FROM held JOIN basket_contents USING (basket)
    WHERE sku > skus[-1]
    QUALIFY count(*) OVER (PARTITION BY skus, sku) >= greatest(5, (n + 4999) // 5000)
)
SELECT skus, len(skus)::INT AS set_size, count(*) AS baskets, count(*) / n AS support
FROM held
WHERE len(skus) > 1
GROUP BY skus, n
