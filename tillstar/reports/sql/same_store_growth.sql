-- Growth of the stores that sold in a month and a year before it.
-- uses: reports.store_lines
WITH open_months AS (
    SELECT store, month, coalesce(sum(revenue), 0) AS net
    FROM store_lines
    GROUP BY store, month
    HAVING bool_or(kind = 'sale')
)
SELECT own.month AS sales_month, count(*) AS stores, sum(own.net) AS revenue,
       sum(earlier.net) AS revenue_prior_year,
       if(revenue_prior_year > 0, (revenue - revenue_prior_year)::DOUBLE / revenue_prior_year, NULL)
           AS growth
FROM open_months AS own
JOIN open_months AS earlier
  ON earlier.store = own.store AND earlier.month = own.month - INTERVAL 1 YEAR
GROUP BY own.month
