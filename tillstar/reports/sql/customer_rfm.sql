-- Quintile scores from each customer's rank.
-- uses: model.lines
WITH buyers AS (
    SELECT customer, max(day) FILTER (kind = 'sale') AS last_sale,
           count(DISTINCT day) FILTER (kind = 'sale') AS frequency,
           coalesce(sum(revenue), 0) AS monetary
    FROM lines
    WHERE known
    GROUP BY customer
    HAVING frequency > 0
)
SELECT customer AS codigo_cliente, (max(last_sale) OVER () - last_sale)::INT AS recency_days,
       frequency, monetary,
       (1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
