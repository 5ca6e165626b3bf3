-- Customers by first and last store.
-- uses: model.customer_first_last
SELECT ident_loja_primeira_compra AS first_store, ident_loja_ultima_compra AS last_store,
       count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY ident_loja_primeira_compra) AS share
FROM customer_first_last
GROUP BY 1, 2
