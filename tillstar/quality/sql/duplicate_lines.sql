-- Groups of lines that are equal but for their id.
-- uses: model.lines
SELECT first_id_item, last_id_item, copies, cd_order AS pedido,
       (copies - 1) * revenue AS excess_revenue
FROM (
    SELECT * EXCLUDE (id_item), min(id_item) AS first_id_item, max(id_item) AS last_id_item,
           count(*) AS copies
    FROM lines
    GROUP BY ALL
)
WHERE copies > 1
