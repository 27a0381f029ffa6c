"""Column expressions shared by the reports; all are built-in Spark functions."""

from listing_analytics.functions import expressions

__all__ = ["expressions"]
