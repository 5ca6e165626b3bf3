-- Discrete percentiles of the gaps that end in each year.
-- uses: model.order_sequence
WITH years AS (
    SELECT year(data_emissao)::INT AS sales_year, count(*) AS gaps,
           avg(dias_entre_compras) AS mean_days, list_sort(list(dias_entre_compras)) AS sorted
    FROM order_sequence
    WHERE dias_entre_compras IS NOT NULL
    GROUP BY 1
)
SELECT sales_year, gaps, mean_days,
       sorted[(25 * gaps + 99) // 100] AS p25_days, sorted[(50 * gaps + 99) // 100] AS p50_days,
       sorted[(75 * gaps + 99) // 100] AS p75_days, sorted[(90 * gaps + 99) // 100] AS p90_days
FROM years
