-- The Kaplan-Meier estimate per cohort year.
-- uses: reports.buyer_sales
WITH buyers AS (
    SELECT year(first_day)::INT AS cohort_year, min(day) FILTER (day > first_day) AS second_day,
           first_day
    FROM buyer_sales
    GROUP BY customer, first_day
), durations AS (
    SELECT *, (coalesce(second_day, (SELECT max(day) FROM buyer_sales)) - first_day)::INT
                  AS duration_days
    FROM buyers
), events AS (
    SELECT cohort_year, duration_days,
           (SELECT count(*) FROM durations AS other
            WHERE other.cohort_year = own.cohort_year
              AND other.duration_days >= own.duration_days) AS at_risk,
           count(*) AS repurchases
    FROM durations AS own
    WHERE second_day IS NOT NULL
    GROUP BY cohort_year, duration_days
)
SELECT *, product(1 - repurchases / at_risk)
              OVER (PARTITION BY cohort_year ORDER BY duration_days) AS survival
FROM events
