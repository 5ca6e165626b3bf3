-- Every cell below a header, with its value as text, as a time and as a number.
WITH cells AS (
    SELECT file_name, row_no, len(cells) AS width,
           generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS cell
    FROM (FROM extract_rows QUALIFY row_no > min(row_no) OVER (PARTITION BY file_name))
)
SELECT *, if(cell IN ('', 'NA', 'N/A', '#N/A', 'NULL', 'NaN', 'nan'), NULL, cell) AS value,
       if(regexp_matches(value, '^\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d|$)') AND value >= '0001',
          try_strptime(replace(value[:19], 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), NULL)
           AS moment,
       CASE WHEN NOT regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN NULL
            WHEN column_no <= 10 THEN try_cast(value AS DECIMAL(18, 4))
            ELSE try_cast(try_cast(value AS DECIMAL(18, 0)) AS INT) END AS number
FROM cells
