"""Reports built on the model: segments, cohorts, sales, stores, products, prices and returns.

Monetary sums ignore nulls and default to 0. Lines under review are excluded unless a report
states otherwise. Window functions run on rows pre-aggregated by day, month or store, so window
size is bounded by the number of dates or stores rather than the number of lines.
"""
