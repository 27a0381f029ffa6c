"""Reusable DataFrame operators: exact percentiles, outlier rules and listing joins."""
