-- The dated sales and returns that have a store key.
-- uses: model.lines
SELECT * FROM lines WHERE kind <> 'review' AND day IS NOT NULL AND store IS NOT NULL
