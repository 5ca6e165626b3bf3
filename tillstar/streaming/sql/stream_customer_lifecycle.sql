-- The labels for 2025 over the history and the feed.
-- uses: streaming.all_lines
WITH standing AS (
    SELECT customer, sum(revenue) FILTER (year(day) = 2025) AS this_year,
           sum(revenue) FILTER (year(day) = 2024) AS one_back,
           sum(revenue) FILTER (year(day) = 2023) AS two_back, sum(revenue) AS lifetime,
           sum(revenue) FILTER (kind = 'return') AS returned
    FROM all_lines
    WHERE known
    GROUP BY customer
)
SELECT customer AS codigo_cliente,
       CASE WHEN this_year > 0 AND one_back > 0 THEN 'Recorrente'
            WHEN this_year > 0 AND two_back > 0 THEN 'Reativado'
            WHEN this_year > 0 THEN 'Novo'
            WHEN one_back > 0 OR two_back > 0 THEN 'Perdido'
            WHEN lifetime = 0 AND returned < 0 THEN 'Devolução'
            ELSE 'Avaliar' END AS qualificacao,
       coalesce(this_year, 0) AS revenue_2025, coalesce(lifetime, 0) AS revenue_total
FROM standing
