-- The loaded lines and those of the feed that are not among them.
-- uses: model.lines streaming.feed_lines
SELECT * FROM lines
UNION ALL BY NAME
SELECT * FROM feed_lines ANTI JOIN sales_raw USING (id_item)
