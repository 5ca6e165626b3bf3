-- Discounted orders per customer, and their share rounded half up in whole numbers.
-- uses: model.customer_totals model.order_discount
WITH credited AS (
    SELECT codigo_cliente, count(pedido) FILTER (possui_desconto = 'S') AS marked_down,
           count(pedido) AS all_orders
    FROM order_discount
    GROUP BY codigo_cliente
)
SELECT codigo_cliente, marked_down AS nro_pedidos_com_desconto,
       all_orders - marked_down AS nro_pedidos_sem_desconto,
       ((200 * marked_down + nro_pedidos_cliente) // nullif(2 * nro_pedidos_cliente, 0))::INT
           AS part_desconto,
       ['N', 'S'][1 + (part_desconto >= 33.33)::INT] AS cliente_desconto,
       (part_desconto >= 33.33)::INT AS nro_clientes_desconto
FROM customer_totals LEFT JOIN credited USING (codigo_cliente)
