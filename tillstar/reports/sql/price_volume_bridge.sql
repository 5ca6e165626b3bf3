-- The change from 2023 to 2024 per category, in four effects.
-- uses: model.categorized_lines
WITH sold AS (
    SELECT categoria,
           sum(units) FILTER (year(day) = 2023) AS q0, sum(units) FILTER (year(day) = 2024) AS q1,
           sum(revenue) FILTER (year(day) = 2023) AS r0,
           sum(revenue) FILTER (year(day) = 2024) AS r1,
           (sign(r0) * ((2 * q1 * (abs(r0) * 10000)::HUGEINT + q0) // (2 * q0)))::DECIMAL(34, 0)
               * 0.0001 AS revalued
    FROM categorized_lines
    WHERE kind = 'sale' AND cd_sku IS NOT NULL AND vl_price IS NOT NULL
      AND year(day) IN (2023, 2024)
    GROUP BY categoria, cd_sku
)
SELECT categoria, coalesce(sum(r0), 0) AS revenue_2023, coalesce(sum(r1), 0) AS revenue_2024,
       coalesce(sum(revalued - r0), 0) AS volume_effect,
       coalesce(sum(r1 - revalued), 0) AS price_effect,
       coalesce(sum(r1) FILTER (q0 IS NULL), 0) AS new_effect,
       coalesce(sum(-r0) FILTER (q1 IS NULL), 0) AS dropped_effect
FROM sold
GROUP BY categoria
