-- Runs of consecutive years with one label.
-- uses: model.yearly_labels
SELECT customer AS codigo_cliente, label AS qualificacao, min(anchor) AS from_year,
       max(anchor) AS to_year, max(anchor) = 2025 AS is_current
FROM (
    SELECT *, anchor - row_number() OVER (PARTITION BY customer, label ORDER BY anchor) AS run
    FROM yearly_labels
)
GROUP BY customer, label, run
