-- The size of each model table, and the revenue of the two that carry it.
-- uses: model.lines model.dim_store model.dim_product model.order_sequence model.dim_customer
SELECT 'fact_sales' AS table_name, count(*) AS row_count, coalesce(sum(revenue), 0) AS revenue
FROM lines
UNION ALL SELECT 'dim_store', count(*), NULL FROM dim_store
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'order_sequence', count(*), NULL FROM order_sequence
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL
SELECT 'customer_profile', count(*), coalesce(sum(vlr_venda_total), 0) FROM customer_totals
