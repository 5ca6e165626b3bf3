-- Order lines with their kind, day, time, keys and signed amounts.
SELECT *, units * vl_price::DECIMAL(38, 4) AS revenue,
       units * (vl_price::DECIMAL(38, 4) - coalesce(vl_cost, 0)) AS profit,
       customer <> 'Não Informado' AS known,
       date_trunc('month', day)::DATE AS month,
       coalesce(kind <> 'review' AND list_price > vl_price, false) AS discounted
FROM (
    SELECT *,
           CASE WHEN qt_ordered_units > 0 AND qt_returned_units = 0 THEN 'sale'
                WHEN qt_ordered_units = 0 AND qt_returned_units < 0 THEN 'return'
                ELSE 'review' END AS kind,
           if(kind <> 'review', qt_ordered_units::BIGINT + qt_returned_units, NULL) AS units,
           if(regexp_matches(ts_order, '^\d{4}-\d\d-\d\d') AND ts_order >= '0001',
              try_strptime(ts_order[:10], '%Y-%m-%d')::DATE, NULL) AS day,
           CASE WHEN length(ts_order) = 10 THEN day::TIMESTAMP
                WHEN day IS NOT NULL AND regexp_matches(ts_order, '^.{10} \d\d:\d\d:\d\d')
                THEN try_strptime(ts_order[:19], '%Y-%m-%d %H:%M:%S') END AS moment,
           if(cd_customer IS NULL, 'Não Informado', split_part(cd_customer, '.', 1)) AS customer,
           ds_store || ' - ' || ds_province AS store,
           coalesce(nullif(vl_full_price, 0), vl_price) AS list_price
    FROM $input
)
