-- Retention and lifetime revenue by first store.
-- uses: model.customer_profile
SELECT ident_loja_primeira_compra AS ident_loja, count(*) AS customers,
       sum(nro_retido_90_dias)::BIGINT AS retained_90,
       sum(nro_retido_365_dias)::BIGINT AS retained_365,
       coalesce(sum(vlr_venda_total), 0) AS lifetime_revenue
FROM customer_profile
WHERE codigo_cliente <> 'Não Informado'
GROUP BY 1
