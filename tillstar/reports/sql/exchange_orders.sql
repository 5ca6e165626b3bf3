-- Order codes with sales on several days.
-- uses: model.lines
WITH dated AS (
    SELECT *, min(day) FILTER (kind = 'sale') OVER (PARTITION BY cd_order) AS first_day,
           kind = 'sale' AND day = first_day AS original, kind = 'sale' AND day > first_day AS later
    FROM lines
    WHERE day IS NOT NULL AND cd_order IS NOT NULL
)
SELECT cd_order AS pedido, first_day, max(day) FILTER (later) AS last_day,
       coalesce(sum(revenue) FILTER (original), 0) AS original_revenue,
       coalesce(sum(revenue) FILTER (later), 0) AS later_revenue,
       coalesce(-sum(revenue) FILTER (kind = 'return'), 0) AS returned_value,
       count(DISTINCT cd_sku) FILTER (kind = 'sale') - count(DISTINCT cd_sku) FILTER (original)
           AS new_products
FROM dated
GROUP BY cd_order, first_day
HAVING bool_or(later)
