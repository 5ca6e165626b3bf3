-- The restated extract, typed.
-- uses: model.typed_lines(sales_restated)
SELECT * FROM typed_lines_of_sales_restated
