-- Returns with the sales of the same order and product in the 720 hours before.
-- uses: streaming.feed_lines
SELECT back.id_item AS return_id_item, sale.id_item AS sale_id_item, cd_order AS pedido,
       cd_sku AS sku, date_diff('second', sale.moment, back.moment) AS seconds_between,
       back.ds_store <> sale.ds_store AS other_store
FROM feed_lines AS back JOIN feed_lines AS sale USING (cd_order, cd_sku)
WHERE back.kind = 'return' AND sale.kind = 'sale' AND seconds_between BETWEEN 0 AND 720 * 3600
