"""Machine learning models trained on the sales lines.

Predictions use only lines dated before their cut-off. Actual outcomes, where known, are returned
alongside the predictions, and a matching ``*_quality`` function computes evaluation metrics.
"""
