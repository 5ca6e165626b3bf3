-- Customers and revenue per lifecycle label.
-- uses: model.customer_totals model.customer_lifecycle
SELECT qualificacao, count(*) AS customers, coalesce(sum(vlr_venda_2024), 0) AS revenue_2024,
       coalesce(sum(vlr_venda_total), 0) AS revenue_total
FROM customer_totals JOIN customer_lifecycle USING (codigo_cliente)
GROUP BY qualificacao
