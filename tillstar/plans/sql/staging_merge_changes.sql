-- The lines without a change, and the others as their latest change leaves them.
SELECT * FROM sales_raw ANTI JOIN sales_changes USING (id_item)
UNION ALL BY NAME
SELECT id_item, COLUMNS('^(cd_|ts_order|ds_|vl_|qt_)')
FROM (SELECT DISTINCT ON (id_item) * FROM sales_changes ORDER BY id_item, change_id DESC)
WHERE change_type <> 'D'
