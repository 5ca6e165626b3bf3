-- Whether a sale follows the first day within each horizon.
-- uses: model.customer_first_last
WITH repeats AS (
    SELECT codigo_cliente, coalesce(min(day - data_primeira_compra), 366) AS wait
    FROM customer_first_last
    LEFT JOIN lines ON customer = codigo_cliente AND kind = 'sale' AND day > data_primeira_compra
    GROUP BY codigo_cliente
), tests AS (
    SELECT codigo_cliente, wait <= 30 AS "30", wait <= 60 AS "60", wait <= 90 AS "90",
           wait <= 120 AS "120", wait <= 150 AS "150", wait <= 180 AS "180", wait <= 365 AS "365"
    FROM repeats
)
SELECT codigo_cliente,
       CASE WHEN COLUMNS('^(\d+)$') THEN 'S' ELSE 'N' END AS "retido_\1_dias",
       COLUMNS('^(\d+)$')::INT AS "nro_retido_\1_dias"
FROM tests
