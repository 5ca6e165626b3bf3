-- Fact rows for the lines that are not loaded yet.
-- uses: streaming.feed_lines
SELECT id_item, cd_order AS pedido,
       MAP {'sale': 'Venda', 'return': 'Devolução', 'review': 'Avaliar'}[kind] AS tipo_movimento,
       moment AS data_hora_emissao, customer AS codigo_cliente, store AS ident_loja, cd_sku AS sku,
       units AS qtd_venda, revenue AS vlr_venda, profit AS lucro_bruto
FROM feed_lines ANTI JOIN sales_raw USING (id_item)
