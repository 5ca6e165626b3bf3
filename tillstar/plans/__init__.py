"""Multi-step jobs that build the stored model and keep it up to date.

Every job can be interrupted at any point and rerun, because each step commits its output and its
completion marker atomically.
"""
