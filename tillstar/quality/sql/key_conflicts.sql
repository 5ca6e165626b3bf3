-- Keys with more than one value.
WITH pairs(rule_name, key_value, value) AS (
    SELECT 'sku_category', cd_sku, ds_category FROM sales_raw
    UNION ALL SELECT 'store_province', ds_store, ds_province FROM sales_raw
    UNION ALL SELECT 'order_customer', cd_order, string_split(cd_customer, '.')[1] FROM sales_raw
    UNION ALL SELECT 'order_store', cd_order, ds_store FROM sales_raw
), counted AS (
    SELECT *, count(*) AS n FROM pairs WHERE key_value IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT rule_name, key_value, count(*) AS distinct_values, sum(n)::BIGINT AS lines,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_lines
FROM counted
GROUP BY rule_name, key_value
HAVING count(*) > 1
