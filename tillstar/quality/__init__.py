"""Staging data quality checks: missing values, duplicates, key conflicts and price outliers."""
