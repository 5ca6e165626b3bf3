"""Load extracts into the staging table.

Columns are mapped by position; header names are ignored. All data is validated before the target
is modified, and invalid records are written to a quarantine table with a rejection reason.
"""
