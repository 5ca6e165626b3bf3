-- The classes of the cells at each position.
-- uses: ingest.sheet_cells
SELECT column_no, count(*) AS cells, count(*) - count(value) AS missing_cells,
       count(*) FILTER (regexp_full_match(value, '-?\d+')) AS whole_cells,
       count(*) FILTER (regexp_full_match(value, '-?\d+\.\d+')) AS decimal_cells,
       count(try_strptime(value[:10], '%Y-%m-%d'))
           FILTER (regexp_matches(value, '^\d{4}-\d\d-\d\d') AND value >= '0001') AS date_cells,
       count(value) - whole_cells - decimal_cells - date_cells AS text_cells,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
FROM sheet_cells
GROUP BY column_no
