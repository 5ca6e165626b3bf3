-- The mean gap per customer, rounded half up in whole numbers.
-- uses: model.order_sequence
SELECT codigo_cliente,
       (((200 * sum(dias_entre_compras) + count(dias_entre_compras))
         // nullif(2 * count(dias_entre_compras), 0))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS dias_entre_compras
FROM order_sequence
GROUP BY codigo_cliente
