-- The distinct products sold under each order code.
-- uses: model.lines
SELECT DISTINCT cd_order AS basket, cd_sku AS sku
FROM lines
WHERE kind = 'sale' AND cd_order IS NOT NULL AND cd_sku IS NOT NULL
