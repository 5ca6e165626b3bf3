-- The typed lines with their product's category.
-- uses: model.lines model.dim_product
SELECT lines.*, coalesce(categoria, 'Não Informada') AS categoria
FROM lines LEFT JOIN dim_product ON sku = cd_sku
