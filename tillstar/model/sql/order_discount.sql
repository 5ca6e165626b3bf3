-- The line that decides each order's discount flag and customer.
-- uses: model.lines
SELECT DISTINCT ON (cd_order)
       cd_order AS pedido, id_item, customer AS codigo_cliente,
       if(discounted, 'S', 'N') AS possui_desconto
FROM lines
ORDER BY cd_order, discounted DESC, id_item
