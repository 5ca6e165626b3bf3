-- Runs of observed days with one list price.
-- uses: model.lines
WITH days AS (
    SELECT cd_sku, day, vl_full_price
    FROM lines
    WHERE kind = 'sale' AND day IS NOT NULL AND cd_sku IS NOT NULL AND vl_full_price <> 0
    GROUP BY cd_sku, day, vl_full_price
    QUALIFY row_number()
        OVER (PARTITION BY cd_sku, day ORDER BY count(*) DESC, vl_full_price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY cd_sku ORDER BY day)
              - row_number() OVER (PARTITION BY cd_sku, vl_full_price ORDER BY day) AS run
    FROM days
)
SELECT cd_sku AS sku, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY cd_sku ORDER BY min(day)) AS valid_to,
       vl_full_price AS list_price, count(*) AS observed_days
FROM runs
GROUP BY cd_sku, vl_full_price, run
