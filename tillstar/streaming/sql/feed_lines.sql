-- Each line of the feed once, typed.
-- uses: streaming.arrivals model.typed_lines(arrivals)
SELECT * FROM typed_lines_of_arrivals
