-- Hourly figures of the lines that arrived within 72 hours.
-- uses: streaming.feed_lines
SELECT store AS ident_loja, date_trunc('hour', moment) AS hour_start, count(*) AS lines,
       sum(units)::BIGINT AS units, coalesce(sum(revenue), 0) AS revenue
FROM feed_lines
WHERE kind <> 'review' AND ts_received <= moment + INTERVAL 72 HOUR
GROUP BY 1, 2
