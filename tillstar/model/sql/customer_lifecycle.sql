-- Segment flags, from the pattern of years bought in: 2024, 2023, 2022.
-- uses: model.customer_totals
WITH patterns AS (
    SELECT codigo_cliente,
           if(vlr_venda_2024 > 0, 'S', 'N') || if(vlr_venda_2023 > 0, 'S', 'N')
               || if(vlr_venda_2022 > 0, 'S', 'N') AS bought,
           bought = 'SNN' AS is_new, bought LIKE 'SS_' AS recurring, bought = 'SNS' AS reactivated,
           bought LIKE 'N%S%' AS lost,
           coalesce(vlr_venda_total = 0 AND vlr_devolucao_total > 0, false) AS refunded
    FROM customer_totals
)
SELECT codigo_cliente, bought[1] AS ativo, (bought[1] = 'S')::INT AS nro_clientes_ativos,
       bought[1] AS comprou_2024, bought[2] AS comprou_2023, bought[3] AS comprou_2022,
       if(is_new, 'S', 'N') AS cliente_novo, is_new::INT AS nro_clientes_novos,
       if(recurring, 'S', 'N') AS cliente_recorrente, recurring::INT AS nro_clientes_recorrentes,
       if(reactivated, 'S', 'N') AS cliente_reativado, reactivated::INT AS nro_clientes_reativados,
       if(lost, 'S', 'N') AS cliente_perdido, lost::INT AS nro_clientes_perdidos,
       if(refunded, 'S', 'N') AS cliente_devolucao, refunded::INT AS nro_clientes_devolucao,
       ['Novo', 'Recorrente', 'Reativado', 'Perdido', 'Devolução', 'Avaliar']
           [list_position([is_new, recurring, reactivated, lost, refunded, true], true)]
           AS qualificacao
FROM patterns
