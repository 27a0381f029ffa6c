"""Batch intake of a listing extract.

Reads ``advertisement`` and ``flats`` with their declared types (a missing or
uncastable column fails the job), drops repeated listing rows and saves three
tables under the output location: ``listings`` (one row per listing id),
``flats`` (as read) and ``listing_quality_issues`` (the quarantine report).
Invalid values are reported, never repaired or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.plans.quality import listing_quality_issues
from listing_analytics.sources.sinks import new_run_id, publish_table
from listing_analytics.sources.tables import ListingTables, distinct_listings, read_table


def ingest_listings(spark: SparkSession, source: str, output: str, run_id: str | None = None) -> DataFrame:
    """Runs the intake and returns the saved listing table as read back."""
    run_id = run_id or new_run_id()
    advertisement = read_table(spark, source, "advertisement")
    flats = read_table(spark, source, "flats")
    tables = ListingTables(
        advertisement=advertisement,
        flats=flats,
        city=None,
        settlement_type=None,
    )
    base = output.rstrip("/")
    publish_table(flats, f"{base}/flats", run_id=run_id)
    publish_table(listing_quality_issues(tables), f"{base}/listing_quality_issues", run_id=run_id)
    return publish_table(distinct_listings(advertisement), f"{base}/listings", run_id=run_id)
