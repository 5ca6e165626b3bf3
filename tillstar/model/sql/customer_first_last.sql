-- Store and day of each known customer's first and last line.
-- uses: model.lines
WITH history AS (
    SELECT customer,
           list({'store': store, 'day': day} ORDER BY day NULLS FIRST, moment NULLS FIRST, id_item)
               AS seen
    FROM lines
    WHERE known
    GROUP BY customer
)
SELECT customer AS codigo_cliente,
       seen[1].store AS ident_loja_primeira_compra, seen[-1].store AS ident_loja_ultima_compra,
       seen[1].day AS data_primeira_compra, seen[-1].day AS data_ultima_compra
FROM history
