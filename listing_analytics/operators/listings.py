"""Joins that turn the four tables into clean, row-level listings.

Plan shape: the small lookups (``city``, ``settlement_type``) are joined to
``flats`` without hints, so Catalyst broadcasts them when their estimated size
is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
sort-merge join otherwise.  The outlier limits are a one-row broadcast.  The
filtered flats then meet the de-duplicated listings in one shuffle join on
``id``; the de-duplication's hash partitioning on ``id`` is reused, so the
listing side is shuffled once.  Date filters are applied to the raw listing
rows so that they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.operators.outliers import flats_without_outliers
from listing_analytics.sources.tables import ListingTables, distinct_listings

DEFAULT_PERIOD = (2015, 2018)


def listings_in_period(tables: ListingTables, period=DEFAULT_PERIOD) -> DataFrame:
    """Distinct listings published in the inclusive year range (all listings if ``period`` is None)."""
    ads = tables.advertisement
    if period is not None:
        ads = ads.where(E.year_range_filter("first_day_exposition", *period))
    return distinct_listings(ads)


def join_flats(listings: DataFrame, flats: DataFrame, how: str = "inner") -> DataFrame:
    """Distinct listings joined to their flats by id, in one task per shuffle partition.

    Left alone, adaptive execution merges small partitions until there is about one task per
    core, so each task would hold more listings the larger the tables are.
    """
    partitions = int(flats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listings.join(flats.repartition(partitions, "id"), "id", how)


def clean_flats(
    tables: ListingTables,
    kind: str | None = E.TOWN_KIND,
    require_kind: bool = True,
    require_city: bool = True,
    limits: DataFrame | None = None,
) -> DataFrame:
    """Flats kept by the outlier rules, with their settlement kind and name.

    ``kind`` keeps one settlement kind by its exact name; with ``kind=None`` any
    matched kind passes (or, with ``require_kind=False``, any flat).  With
    ``require_city`` the flat needs a ``city_id`` found in ``city``; without it
    the name is NULL for unmatched keys.
    """
    flats = flats_without_outliers(tables.flats, limits)
    types = tables.settlement_type
    if kind is not None:
        types = types.where(F.col("type") == F.lit(kind))
        flats = flats.join(types, "type_id")
    elif require_kind:
        flats = flats.join(types, "type_id")
    else:
        flats = flats.join(types, "type_id", "left")
    flats = flats.join(tables.city, "city_id", "inner" if require_city else "left")
    return flats


def clean_listing_rows(
    tables: ListingTables,
    period=DEFAULT_PERIOD,
    kind: str | None = E.TOWN_KIND,
    require_kind: bool = True,
    require_city: bool = True,
) -> DataFrame:
    """Listings of the period joined to their clean flat (one row per listing id)."""
    listings = listings_in_period(tables, period)
    flats = clean_flats(tables, kind=kind, require_kind=require_kind, require_city=require_city)
    return join_flats(listings, flats)


def with_lookups(df: DataFrame, tables: ListingTables) -> DataFrame:
    """Adds settlement name ``city`` and kind name ``type``; NULL for NULL or unmatched keys."""
    return df.join(tables.city, "city_id", "left").join(tables.settlement_type, "type_id", "left")
