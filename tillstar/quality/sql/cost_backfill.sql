-- The nearest costed line of the same product, preferring the past.
-- uses: model.lines
SELECT DISTINCT ON (line.id_item)
       line.id_item, donor.id_item AS donor_id_item, donor.vl_cost AS filled_cost,
       line.units * (line.vl_price::DECIMAL(38, 4) - donor.vl_cost) AS gross_profit
FROM (FROM lines WHERE kind <> 'review' AND coalesce(vl_cost, 0) = 0) AS line
LEFT JOIN (FROM lines WHERE vl_cost <> 0 AND day IS NOT NULL) AS donor
       ON donor.cd_sku = line.cd_sku AND line.day IS NOT NULL
ORDER BY line.id_item, donor.day > line.day, abs(donor.day - line.day),
         if(donor.day > line.day, donor.id_item, -donor.id_item)
