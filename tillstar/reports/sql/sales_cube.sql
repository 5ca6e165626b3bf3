-- All subtotals by year, province and category.
-- uses: model.categorized_lines
SELECT grouping(sales_year, ds_province, categoria)::INT AS rolled_up,
       sales_year, ds_province AS provincia, categoria, count(*) AS lines,
       count(DISTINCT cd_order) AS orders, sum(units)::BIGINT AS units,
       coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS gross_profit
FROM (SELECT *, year(day)::INT AS sales_year FROM categorized_lines WHERE kind <> 'review')
GROUP BY CUBE (sales_year, ds_province, categoria)
HAVING count(*) > 0
