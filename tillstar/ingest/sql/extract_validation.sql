-- The faults of each file.
-- uses: ingest.sheet_cells
WITH files AS (
    SELECT file_name, count(*) - 1 AS data_rows, count(*) FILTER (len(cells) <> 12) AS width_faults
    FROM extract_rows
    GROUP BY file_name
)
SELECT file_name, data_rows, width_faults,
       count(value) FILTER (column_no >= 8 AND number IS NULL) AS number_faults,
       count(value) FILTER (column_no IN (1, 3, 4, 5, 6, 7) AND length(value) > 200)
           AS length_faults,
       count(value) FILTER (column_no = 2 AND moment IS NULL) AS bad_times,
       width_faults + number_faults + length_faults = 0 AS accepted
FROM files LEFT JOIN (FROM sheet_cells WHERE width = 12) USING (file_name)
GROUP BY file_name, data_rows, width_faults
