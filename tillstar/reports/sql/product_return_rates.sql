-- Return rates of products and their categories.
-- uses: model.categorized_lines
WITH moved AS (
    SELECT cd_sku AS sku, categoria, sum(qt_ordered_units)::BIGINT AS sold_units,
           -sum(qt_returned_units)::BIGINT AS returned_units
    FROM categorized_lines
    WHERE kind <> 'review' AND cd_sku IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, returned_units / nullif(sold_units, 0) AS return_rate,
       sum(returned_units) OVER category / nullif(sum(sold_units) OVER category, 0)
           AS category_return_rate
FROM moved
WINDOW category AS (PARTITION BY categoria)
