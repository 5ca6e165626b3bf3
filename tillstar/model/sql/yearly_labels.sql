-- Each known customer's label at the end of 2022 to 2025, from the lines dated until then.
-- uses: model.lines
WITH standing AS (
    SELECT customer, anchor::INT AS anchor,
           sum(revenue) FILTER (year(day) = anchor) > 0 AS this_year,
           sum(revenue) FILTER (year(day) = anchor - 1) > 0 AS one_back,
           sum(revenue) FILTER (year(day) = anchor - 2) > 0 AS two_back,
           sum(revenue) = 0 AND sum(revenue) FILTER (kind = 'return') < 0 AS refunded
    FROM lines JOIN range(2022, 2026) AS years(anchor) ON year(day) <= anchor
    WHERE known
    GROUP BY customer, anchor
)
SELECT customer, anchor,
       CASE WHEN this_year AND one_back THEN 'Recorrente'
            WHEN this_year AND two_back THEN 'Reativado'
            WHEN this_year THEN 'Novo'
            WHEN one_back OR two_back THEN 'Perdido'
            WHEN refunded THEN 'Devolução'
            ELSE 'Avaliar' END AS label
FROM standing
