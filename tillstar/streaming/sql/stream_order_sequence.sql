-- The purchases of the history and the feed, numbered from scratch.
-- uses: streaming.all_lines model.numbered_purchases(all_lines)
SELECT codigo_cliente, pedido, data_emissao, pos_pedido, dias_entre_compras
FROM numbered_purchases_of_all_lines
