-- Missing values per month and store.
-- uses: model.lines
SELECT month AS sales_month, ds_store AS loja, count(*) AS lines,
       count(*) - count(cd_customer) AS no_customer, count(*) - count(ds_province) AS no_province,
       count(*) - count(cd_sku) AS no_product, count(*) - count(vl_price) AS no_price,
       count(*) - count(nullif(vl_full_price, 0)) AS no_list_price,
       count(*) - count(nullif(vl_cost, 0)) AS no_cost, count(*) - count(units) AS to_review
FROM lines
GROUP BY month, ds_store
