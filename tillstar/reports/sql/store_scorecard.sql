-- Each store's year.
-- uses: reports.store_lines
WITH years AS (
    SELECT year(day)::INT AS sales_year, store AS ident_loja,
           count(DISTINCT cd_order) FILTER (kind = 'sale') AS orders,
           coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS gross_profit,
           100 * gross_profit::DOUBLE / nullif(sum(revenue), 0) AS margin_pct,
           coalesce(sum(revenue) FILTER (kind = 'sale'), 0)::DOUBLE / nullif(orders, 0)
               AS average_ticket,
           -sum(qt_returned_units) / nullif(sum(qt_ordered_units), 0) AS return_rate
    FROM store_lines
    GROUP BY 1, 2
)
SELECT *, rank() OVER (PARTITION BY sales_year ORDER BY revenue DESC) AS revenue_rank FROM years
