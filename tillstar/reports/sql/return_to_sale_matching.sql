-- The latest earlier sale of each return.
-- uses: model.lines
SELECT DISTINCT ON (back.id_item)
       back.id_item, sale.id_item AS sale_id_item, (back.day - sale.day)::INT AS days_to_return,
       back.vl_price::DECIMAL(38, 4) - sale.vl_price AS refund_excess
FROM (FROM lines WHERE kind = 'return') AS back
LEFT JOIN (FROM lines WHERE kind = 'sale' AND known) AS sale
       ON sale.customer = back.customer AND sale.cd_sku = back.cd_sku
      AND sale.moment <= back.moment
ORDER BY back.id_item, sale.moment DESC, sale.id_item DESC
