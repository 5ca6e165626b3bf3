-- Known customers by label and discount habit.
-- uses: model.customer_profile
SELECT qualificacao, cliente_desconto, count(*) AS customers,
       sum(nro_pedidos_cliente)::BIGINT AS orders, coalesce(sum(vlr_venda_total), 0) AS revenue,
       coalesce(sum(vlr_venda_bruta_total), 0) AS list_revenue,
       coalesce(sum(vlr_devolucao_total), 0) AS returned_value,
       revenue::DOUBLE / customers AS revenue_per_customer
FROM customer_profile
WHERE codigo_cliente <> 'Não Informado'
GROUP BY qualificacao, cliente_desconto
