-- One row per order.
-- uses: model.lines
SELECT cd_order AS pedido, min(day) AS first_day, max(day) AS last_day, count(*) AS lines,
       count(DISTINCT cd_sku) AS products, coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS gross_profit,
       ['review', 'sale', 'return', 'mixed']
           [1 + bool_or(kind = 'sale')::INT + 2 * bool_or(kind = 'return')::INT] AS status
FROM lines
WHERE cd_order IS NOT NULL
GROUP BY cd_order
