-- Sales and returns of 2024 by label, category and store.
-- uses: model.categorized_lines model.customer_lifecycle
SELECT if(known, qualificacao, NULL) AS qualificacao, categoria, ds_store AS loja,
       count(*) AS lines, coalesce(sum(revenue), 0) AS revenue
FROM categorized_lines JOIN customer_lifecycle ON codigo_cliente = customer
WHERE kind <> 'review' AND year(day) = 2024
GROUP BY ALL
