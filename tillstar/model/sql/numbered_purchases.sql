-- The purchases among typed lines, numbered per customer, with the previous order and the gap.
WITH bought AS (
    SELECT customer, cd_order, day FROM $input WHERE kind = 'sale' AND known GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER w AS place, lag(cd_order) OVER w AS earlier_order,
           lag(day) OVER w AS earlier_day
    FROM bought
    WINDOW w AS (PARTITION BY customer ORDER BY day NULLS FIRST, cd_order NULLS FIRST)
)
SELECT customer AS codigo_cliente, cd_order AS pedido, day AS data_emissao, place AS pos_pedido,
       if(earlier_order <> cd_order, earlier_order, NULL) AS pedido_anterior,
       if(earlier_order <> cd_order, earlier_day, NULL) AS data_pedido_anterior,
       if(earlier_order <> cd_order, place - 1, NULL) AS pos_pedido_anterior,
       (day - data_pedido_anterior)::INT AS dias_entre_compras
FROM ranked
