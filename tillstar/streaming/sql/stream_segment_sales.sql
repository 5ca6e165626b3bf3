-- The feed's daily figures by the label from the loaded history.
-- uses: streaming.feed_lines model.customer_lifecycle
SELECT day AS sales_day, qualificacao, count(*) AS lines, coalesce(sum(revenue), 0) AS revenue
FROM feed_lines LEFT JOIN customer_lifecycle ON codigo_cliente = nullif(customer, 'Não Informado')
WHERE kind <> 'review' AND day IS NOT NULL
GROUP BY 1, 2
