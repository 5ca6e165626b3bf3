-- The staging lines, typed.
-- uses: model.typed_lines(sales_raw)
SELECT * FROM typed_lines_of_sales_raw
