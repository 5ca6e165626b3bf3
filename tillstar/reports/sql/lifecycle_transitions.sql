-- Customers by their labels in two successive years.
-- uses: model.yearly_labels
SELECT later.anchor AS anchor_year, earlier.label AS label_before, later.label AS label_after,
       count(*) AS customers
FROM yearly_labels AS later
LEFT JOIN yearly_labels AS earlier
       ON earlier.customer = later.customer AND earlier.anchor = later.anchor - 1
WHERE later.anchor >= 2023
GROUP BY ALL
