"""Spark-native analytics for resale-flat listings.

The package turns the four listing tables (``advertisement``, ``flats``,
``city`` and ``settlement_type``) into market reports: table profiles,
outlier limits by exact percentiles, time-on-market segments, publication
and removal seasonality, data-quality quarantines and dashboard extracts.

Reports are built from built-in Spark expressions, so the same code runs on
a laptop and on a cluster; those with percentiles run a job when called.  ``listing_analytics.jobs``
exposes each report as a function of ``(spark, location)``.
"""

from listing_analytics.sources.tables import ListingTables, load_tables, read_table

__all__ = ["ListingTables", "load_tables", "read_table"]
