-- Every line in the order of its time text, with a running revenue.
-- uses: model.lines
SELECT row_number() OVER journal AS journal_no, id_item, ts_order, revenue,
       sum(coalesce(revenue, 0)) OVER journal AS running_revenue
FROM lines
WINDOW journal AS (ORDER BY ts_order NULLS FIRST, id_item)
