"""The scheduled run: from a raw extract to clean tables, quarantines, reports and the dashboard table.

All seven tables are written out of sight first and shown together at the end,
so a run that fails on the way leaves every earlier table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.plans import activity, market, quality, seasonality
from listing_analytics.sources import sinks
from listing_analytics.sources.tables import LISTING_TABLE_SCHEMAS, load_tables, read_table, table_path

PARTITIONS = {"activity_segments": ["region"], "dashboard_extract": ["publish_month"]}


def check_source(spark: SparkSession, source: str) -> None:
    """Fails if a declared column is missing from a table or a value cannot be cast to its declared type.

    Only columns stored with another type are read.
    """
    for name, schema in LISTING_TABLE_SCHEMAS.items():
        typed = read_table(spark, source, name)
        stored = spark.read.parquet(table_path(source, name)).schema
        cast = [field.name for field in schema.fields if stored[field.name].dataType != field.dataType]
        if cast:
            typed.agg(*[F.count(column) for column in cast]).collect()


def refresh_reports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Replaces the seven tables under ``output``; returns each one's name and number of rows as read back."""
    check_source(spark, source)
    tables = load_tables(spark, source)
    dashboard = market.dashboard_table_by_month(tables)
    results = {
        "listings": tables.listings,
        "flats": tables.flats,
        "listing_issues": quality.listing_quality_issues(tables),
        "flat_issues": quality.flat_quality_issues(tables),
        "activity_segments": activity.activity_segments(tables),
        "monthly_seasonality": seasonality.monthly_seasonality(tables),
        "dashboard_extract": dashboard,
    }
    base, run_id = output.rstrip("/"), sinks.new_run_id()
    for name, table in results.items():
        sinks.stage_table(table, f"{base}/{name}", run_id, PARTITIONS.get(name, ()))
    counts = []
    for name, table in results.items():
        saved = sinks.show_staged(spark, f"{base}/{name}", run_id, table.schema)
        counts.append(saved.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")))
    manifest = counts[0]
    for count in counts[1:]:
        manifest = manifest.union(count)
    return manifest
