-- The sound rows of the columnar extract, typed and numbered.
WITH texts AS (
    SELECT row_id,
           if(COLUMNS(* EXCLUDE (row_id))::VARCHAR
                  IN ('', 'NA', 'N/A', '#N/A', 'NULL', 'NaN', 'nan', '-nan'),
              NULL, COLUMNS(* EXCLUDE (row_id))::VARCHAR) AS "\0"
    FROM extract_frames
), typed AS (
    SELECT *, order_code AS cd_order,
           if(regexp_matches(order_time, '^\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d|$)'),
              strftime(try_strptime(replace(order_time[:19], 'T', ' '),
                                    ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), '%Y-%m-%d %H:%M:%S'),
              NULL) AS ts_order,
           regexp_replace(try_cast(customer_no AS DECIMAL(38, 12))::VARCHAR, '\.?0+$', '')
               AS cd_customer,
           store AS ds_store, province AS ds_province, product AS cd_sku, category AS ds_category,
           try_cast(list_price AS DECIMAL(18, 4)) AS vl_full_price,
           try_cast(price AS DECIMAL(18, 4)) AS vl_price,
           try_cast(unit_cost AS DECIMAL(18, 4)) AS vl_cost,
           try_cast(try_cast(units_ordered AS DECIMAL(18, 0)) AS INT) AS qt_ordered_units,
           try_cast(try_cast(units_returned AS DECIMAL(18, 0)) AS INT) AS qt_returned_units
    FROM texts
)
SELECT row_number() OVER (ORDER BY row_id) AS id_item, COLUMNS('^(cd|ts|ds|vl|qt)_')
FROM typed
WHERE list_count([customer_no, list_price, price, unit_cost, units_ordered, units_returned])
          = list_count([cd_customer])
            + list_count([vl_full_price, vl_price, vl_cost, qt_ordered_units, qt_returned_units])
  AND greatest(0, length(order_code), length(store), length(province), length(product),
               length(category)) <= 200
