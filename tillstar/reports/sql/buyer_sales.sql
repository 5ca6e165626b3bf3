-- The dated sales of known customers, each with the customer's first sale day.
-- uses: model.lines
SELECT *, min(day) OVER (PARTITION BY customer) AS first_day
FROM lines
WHERE kind = 'sale' AND known AND day IS NOT NULL
