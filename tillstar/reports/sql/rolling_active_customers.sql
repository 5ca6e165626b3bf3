-- Distinct buyers in the spans that end with each sale day.
-- uses: reports.buyer_sales
SELECT sales_day,
       count(DISTINCT customer) FILTER (day = sales_day) AS active_1,
       count(DISTINCT customer) FILTER (day > sales_day - 30) AS active_30,
       count(DISTINCT customer) FILTER (day > sales_day - 90) AS active_90,
       count(DISTINCT customer) AS active_365,
       count(DISTINCT customer) FILTER (first_day = sales_day) AS first_time
FROM (SELECT DISTINCT day AS sales_day FROM buyer_sales)
JOIN (SELECT DISTINCT customer, day, first_day FROM buyer_sales)
  ON day BETWEEN sales_day - 364 AND sales_day
GROUP BY sales_day
