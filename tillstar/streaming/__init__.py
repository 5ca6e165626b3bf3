"""Structured Streaming jobs that maintain tables from the POS feed or a drop folder of extracts.

Results are independent of input order, batch boundaries and late arrival. A stopped job resumes
without losing or duplicating data.
"""
