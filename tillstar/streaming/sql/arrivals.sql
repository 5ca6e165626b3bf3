-- The feed without its repeats.
SELECT DISTINCT * FROM sales_feed
