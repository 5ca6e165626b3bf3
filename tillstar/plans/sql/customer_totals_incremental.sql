-- The totals of a full rebuild from the merged lines.
-- uses: plans.staging_merge_changes model.typed_lines(staging_merge_changes)
SELECT customer AS codigo_cliente, count(*) AS lines, count(DISTINCT cd_order) AS orders,
       coalesce(sum(revenue), 0) AS revenue_total,
       coalesce(sum(revenue) FILTER (year(day) = 2024), 0) AS revenue_2024,
       max(day) FILTER (kind = 'sale') AS last_sale_day
FROM typed_lines_of_staging_merge_changes
GROUP BY customer
