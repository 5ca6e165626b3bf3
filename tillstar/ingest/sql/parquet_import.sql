-- The sound rows of a typed extract, cleaned and numbered in the order in which they are stored.
WITH cleaned AS (
    SELECT row_number() OVER () AS place,
           if(COLUMNS('^(cd|ts|ds)_.*') IN ('', 'NA', 'N/A', '#N/A', 'NULL', 'NaN', 'nan'),
              NULL, COLUMNS('^(cd|ts|ds)_.*')) AS "\0",
           COLUMNS('^(vl|qt)_')
    FROM sales_restated
)
SELECT row_number() OVER (ORDER BY place) AS id_item, * EXCLUDE (place) REPLACE (
           if(regexp_matches(ts_order, '^\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d|$)'),
              strftime(try_strptime(replace(ts_order[:19], 'T', ' '),
                                    ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), '%Y-%m-%d %H:%M:%S'),
              NULL) AS ts_order)
FROM cleaned
WHERE coalesce(length(COLUMNS('^(cd|ds)_')), 0) <= 200
