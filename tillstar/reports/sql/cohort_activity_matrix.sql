-- Activity and revenue per cohort and month of age.
-- uses: reports.buyer_sales
WITH cells AS (
    SELECT date_trunc('month', first_day)::DATE AS cohort_month,
           date_diff('month', first_day, day)::INT AS months_since,
           count(DISTINCT customer) AS active_customers, coalesce(sum(revenue), 0) AS revenue
    FROM buyer_sales
    GROUP BY 1, 2
)
SELECT cohort_month, months_since,
       max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size,
       active_customers, revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
           AS cumulative_revenue_per_customer
FROM cells
