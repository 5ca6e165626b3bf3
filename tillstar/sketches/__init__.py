"""Mergeable sketches that approximate metrics which are expensive to compute exactly."""
