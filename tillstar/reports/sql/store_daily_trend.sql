-- Each store's day beside the days before it.
-- uses: reports.store_lines
WITH days AS (
    SELECT store, day, month, coalesce(sum(revenue), 0) AS net FROM store_lines GROUP BY ALL
)
SELECT own.store AS ident_loja, own.day AS sales_day, own.net AS revenue,
       sum(past.net) FILTER (own.day - past.day < 7) AS revenue_7d,
       sum(past.net) FILTER (own.day - past.day < 28) AS revenue_28d,
       sum(past.net) FILTER (own.month = past.month) AS revenue_mtd,
       sum(past.net) FILTER (own.day - past.day = 364) AS revenue_364_days_ago
FROM days AS own
JOIN days AS past ON past.store = own.store AND past.day BETWEEN own.day - 364 AND own.day
GROUP BY ALL
