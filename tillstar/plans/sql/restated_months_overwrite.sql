-- Each month after the covered ones are replaced.
-- uses: model.lines plans.restated_lines
SELECT month AS sales_month, id_item IS NULL AS restated, count(*) AS lines,
       count(DISTINCT cd_order) AS orders, coalesce(sum(revenue), 0) AS revenue
FROM (
    FROM lines ANTI JOIN restated_lines USING (month)
    UNION ALL BY NAME
    FROM restated_lines WHERE month IS NOT NULL
)
GROUP BY 1, 2
