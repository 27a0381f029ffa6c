"""Merging a newer listing extract into a stored listing table.

Listings are matched by id.  The stored table and the extract are both reduced
to one row per id first, so an id copied many times costs one row per task, and
then meet in one full outer join.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.operators.checkpoints import materialize
from listing_analytics.plans.market import dashboard_table, dashboard_table_by_month
from listing_analytics.sources import sinks
from listing_analytics.sources.tables import ADVERTISEMENT_SCHEMA, ListingTables, distinct_listings, load_tables, read_table

LISTING_COLUMNS = ADVERTISEMENT_SCHEMA.fieldNames()


def listings_as_of(advertisement: DataFrame, as_of) -> DataFrame:
    """The listings as an extract at the end of the day ``as_of`` would have shown them.

    Listings published later are absent; those removed later are still active.
    """
    day = E.as_date(as_of)
    midnight = F.lit(day + _dt.timedelta(days=1)).cast("timestamp_ntz")
    listings = distinct_listings(advertisement.where(F.col("first_day_exposition") <= F.lit(day)))
    still_active = E.removal_time() >= midnight
    return listings.withColumn("days_exposition", F.when(~still_active, F.col("days_exposition"))).select(*LISTING_COLUMNS)


def merge_listings(stored: DataFrame, extract: DataFrame) -> DataFrame:
    """``stored`` brought up to date with ``extract``, one row per id, with what happened to it in ``change``.

    Ids that only ``extract`` has are 'new'.  Known ids take its values: 'removed' if
    the listing was active before and no longer is, else 'unchanged'.  Ids that only
    ``stored`` has keep their values and are 'unchanged'.  Rows of ``extract`` may repeat.
    """
    known = stored.select(F.col("id"), F.struct(*LISTING_COLUMNS).alias("old"))
    current = distinct_listings(extract).select(F.col("id"), F.struct(*LISTING_COLUMNS).alias("new"))
    removed = F.col("old.days_exposition").isNull() & F.col("new.days_exposition").isNotNull()
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNotNull() & removed, "removed").otherwise("unchanged")
    merged = known.join(current, "id", "full").select(F.coalesce("new", "old").alias("row"), change.alias("change"))
    return merged.select("row.*", "change")


def update_stored_listings(spark: SparkSession, location: str, extract: DataFrame) -> DataFrame:
    """Merges ``extract`` into the listing table saved at ``location``; returns the table as read back.

    The table must exist.  It keeps ``change`` of the last merge as a column.
    """
    stored = sinks.read_table_snapshot(spark, location, ADVERTISEMENT_SCHEMA)
    return sinks.publish_table(merge_listings(stored, extract), location)


def merge_listing_extract(spark: SparkSession, source: str, output: str, as_of="2018-12-31") -> DataFrame:
    """Stores the listings of ``source`` as of a day at ``output``, then merges the whole extract into them."""
    advertisement = read_table(spark, source, "advertisement")
    sinks.publish_table(listings_as_of(advertisement, as_of), output)
    return update_stored_listings(spark, output, advertisement)


def update_dashboard_months(spark: SparkSession, location: str, tables: ListingTables) -> DataFrame:
    """Brings the dashboard table saved at ``location`` up to date by rewriting only the months that changed.

    A publication month changed if it has a listing that was not saved before or one that was active
    and no longer is.  Returns, per month of the updated table, ``listing_count``,
    ``new_count``, ``changed_count`` and whether it was ``rewritten``.
    """
    current = dashboard_table(tables)
    path = sinks.latest_snapshot(spark, location)
    saved = sinks.read_snapshot(spark, path, current.schema).select("id", F.col("is_active").alias("was_active"))
    new, changed = F.col("was_active").isNull(), F.col("was_active") & ~F.col("is_active")
    months = current.join(saved, "id", "left").groupBy("publish_month")
    months = months.agg(F.count_if(new).alias("new_count"), F.count_if(changed).alias("changed_count"))
    months = materialize(months.withColumn("rewritten", (F.col("new_count") > 0) | (F.col("changed_count") > 0)))
    rewritten = [row.publish_month for row in months.where("rewritten").select("publish_month").collect()]
    sinks.replace_partitions(dashboard_table_by_month(tables, rewritten), path, "publish_month", rewritten)
    updated = sinks.read_snapshot(spark, path, current.schema)
    counts = updated.groupBy("publish_month").agg(F.count("*").alias("listing_count"))
    return counts.join(months, "publish_month").select("publish_month", "listing_count", "new_count", "changed_count", "rewritten")


def refresh_dashboard_months(spark: SparkSession, source: str, output: str, as_of="2018-12-31") -> DataFrame:
    """Saves the dashboard table as of a day at ``output``, then updates the months that the whole extract changes."""
    tables = load_tables(spark, source)
    stored = dataclasses.replace(tables, advertisement=listings_as_of(tables.advertisement, as_of))
    sinks.publish_table(dashboard_table_by_month(stored), output, partition_by=["publish_month"])
    return update_dashboard_months(spark, output, tables)
