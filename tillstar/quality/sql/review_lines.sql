-- Lines that are neither sale nor return.
-- uses: model.lines
SELECT id_item, cd_order AS pedido, ds_store AS loja,
       CASE WHEN qt_ordered_units IS NULL OR qt_returned_units IS NULL THEN 'missing_count'
            WHEN qt_ordered_units < 0 OR qt_returned_units > 0 THEN 'wrong_sign'
            WHEN qt_ordered_units = 0 AND qt_returned_units = 0 THEN 'no_units'
            ELSE 'sale_and_return' END AS reason,
       qt_ordered_units::BIGINT - qt_returned_units AS quantidade,
       quantidade * vl_price::DECIMAL(38, 4) AS valor
FROM lines
WHERE kind = 'review'
