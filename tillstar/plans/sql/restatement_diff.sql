-- Lines of the covered months whose number of copies differs.
-- uses: model.lines plans.restated_lines
SELECT COLUMNS('^(cd|ts|ds|vl|qt)_'), count(id_item) AS old_copies,
       count(*) - count(id_item) AS new_copies
FROM (FROM lines UNION ALL BY NAME FROM restated_lines)
WHERE month IN (SELECT month FROM restated_lines)
GROUP BY ALL
HAVING old_copies <> new_copies
