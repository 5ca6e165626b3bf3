-- The smallest customer that each one can reach through shared order codes.
-- uses: model.lines
WITH RECURSIVE used AS (
    SELECT DISTINCT customer, cd_order FROM lines WHERE known
), links AS (
    SELECT DISTINCT a.customer AS source, b.customer AS target
    FROM used AS a JOIN used AS b ON a.cd_order = b.cd_order AND a.customer <> b.customer
), reached(customer, origin) AS (
    SELECT customer, customer FROM used
    UNION
    SELECT target, origin FROM reached JOIN links ON source = customer WHERE origin < target
)
SELECT customer AS codigo_cliente, min(origin) AS group_id,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer
