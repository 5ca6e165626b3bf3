-- The monthly management figures.
-- uses: model.lines
WITH months AS (
    SELECT month AS sales_month, count(DISTINCT cd_order) FILTER (kind = 'sale') AS orders,
           count(DISTINCT customer) FILTER (kind = 'sale' AND known) AS customers,
           sum(units)::BIGINT AS units, coalesce(sum(revenue), 0) AS revenue,
           coalesce(-sum(revenue) FILTER (kind = 'return'), 0) AS returned_value,
           coalesce(sum(profit), 0) AS gross_profit
    FROM lines
    WHERE kind <> 'review' AND day IS NOT NULL
    GROUP BY month
)
SELECT own.*,
       sum(own.revenue) OVER (PARTITION BY year(own.sales_month) ORDER BY own.sales_month)
           AS revenue_ytd,
       earlier.revenue AS revenue_prior_year,
       if(earlier.revenue > 0, (own.revenue - earlier.revenue)::DOUBLE / earlier.revenue, NULL)
           AS growth
FROM months AS own
LEFT JOIN months AS earlier ON earlier.sales_month = own.sales_month - INTERVAL 1 YEAR
