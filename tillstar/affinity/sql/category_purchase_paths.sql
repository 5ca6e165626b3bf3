-- Paths of two and three categories, found around each purchase of the second.
-- uses: model.categorized_lines
WITH bought AS (
    SELECT DISTINCT customer, categoria, day
    FROM categorized_lines
    WHERE kind = 'sale' AND known AND cd_sku IS NOT NULL AND day IS NOT NULL
), two_steps AS (
    SELECT DISTINCT customer, a.categoria AS first_category, b.categoria AS second_category, b.day
    FROM bought AS a JOIN bought AS b USING (customer)
    WHERE a.day < b.day
), paths AS (
    SELECT customer, first_category, second_category, NULL AS third_category FROM two_steps
    UNION
    SELECT customer, first_category, second_category, categoria
    FROM two_steps JOIN (SELECT customer, categoria, max(day) AS last_day FROM bought GROUP BY ALL)
         USING (customer)
    WHERE day < last_day
)
SELECT first_category, second_category, third_category, count(*) AS customers
FROM paths
GROUP BY ALL
HAVING count(*) >= 2 AND 100 * count(*) >= (SELECT count(DISTINCT customer) FROM bought)
