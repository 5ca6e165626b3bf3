-- Products by cumulative share of revenue.
-- uses: model.lines
WITH earners AS (
    SELECT cd_sku AS sku, sum(revenue) AS net FROM lines WHERE cd_sku IS NOT NULL
    GROUP BY cd_sku HAVING net > 0
), ranked AS (
    SELECT *, row_number() OVER best AS place, sum(net) OVER best AS so_far,
           sum(net) OVER () AS whole
    FROM earners
    WINDOW best AS (ORDER BY net DESC, sku)
)
SELECT sku, place, net AS revenue, so_far::DOUBLE / whole AS cumulative_share,
       CASE WHEN 5 * (so_far - net) < 4 * whole THEN 'A'
            WHEN 20 * (so_far - net) < 19 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
