-- Retention per monthly cohort and horizon.
-- uses: model.customer_first_last
WITH tested AS (
    SELECT codigo_cliente, data_primeira_compra AS first_day,
           unnest([30, 60, 90, 120, 150, 180, 365]) AS horizon_days
    FROM customer_first_last
), outcomes AS (
    SELECT *, EXISTS (FROM lines WHERE customer = codigo_cliente AND kind = 'sale'
                                   AND day - first_day BETWEEN 1 AND horizon_days) AS came_back
    FROM tested
)
SELECT date_trunc('month', first_day)::DATE AS cohort_month, horizon_days, count(*) AS customers,
       count(*) FILTER (came_back) AS retained, retained / customers AS retention_rate
FROM outcomes
GROUP BY 1, 2
