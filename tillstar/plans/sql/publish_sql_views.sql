-- The size of each model view.
-- uses: plans.star_schema_build
SELECT table_name AS view_name, row_count,
       MAP {'fact_sales': 32, 'dim_store': 4, 'dim_product': 3, 'order_sequence': 8,
            'dim_customer': 3, 'customer_profile': 49}[table_name] AS column_count
FROM star_schema_build
