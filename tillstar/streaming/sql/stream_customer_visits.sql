-- Runs of a customer's lines at a store without a pause of over 30 minutes.
-- uses: streaming.feed_lines
WITH paced AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY customer, ds_store ORDER BY moment)
                       + INTERVAL 30 MINUTE AS after_pause
    FROM feed_lines
    WHERE known AND ds_store IS NOT NULL AND moment IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer, ds_store ORDER BY moment)
                  AS visit
    FROM paced
)
SELECT customer AS codigo_cliente, ds_store AS loja, min(moment) AS visit_start,
       max(moment) AS visit_end, count(*) AS lines, count(DISTINCT cd_order) AS orders,
       coalesce(sum(revenue), 0) AS revenue
FROM numbered
GROUP BY customer, ds_store, visit
