-- Lifetime and yearly totals per customer.
-- uses: model.lines
SELECT customer AS codigo_cliente, 1 AS nro_clientes, sum(revenue) AS vlr_venda_total,
       sum(units * list_price::DECIMAL(38, 4)) AS vlr_venda_bruta_total,
       sum(if(kind = 'sale', 0, -revenue)) AS vlr_devolucao_total,
       sum(if(year(day) = 2024, revenue, 0)) AS vlr_venda_2024,
       sum(if(year(day) = 2023, revenue, 0)) AS vlr_venda_2023,
       sum(if(year(day) = 2022, revenue, 0)) AS vlr_venda_2022,
       count(DISTINCT cd_order) AS nro_pedidos_cliente
FROM lines
GROUP BY customer
