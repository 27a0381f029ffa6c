"""Registered sales and the listings behind them, though the registry has no listing ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.operators.checkpoints import materialize
from listing_analytics.operators.listings import join_flats
from listing_analytics.operators.percentiles import aggregate_with_percentiles, median
from listing_analytics.plans.activity import activity_rows
from listing_analytics.plans.offers import FLAT_FEATURES, all_present
from listing_analytics.sources.tables import ListingTables, distinct_listings


def match_sales_to_listings(sales: DataFrame, tables: ListingTables, max_days: int = 90) -> DataFrame:
    """The removed listing behind each registered sale, one row per sale, matched or not.

    A sale belongs to the listing of an equal flat (settlement, area, rooms, floor and
    floors of the building) whose removal comes directly before it, at most ``max_days`` days
    earlier, with no other removal or sale of such a flat in between.  On one day, removals
    come before sales, each by id.  So only the last removal and the first sale of a
    day can match, and each flat's history is one row per day, however many equal flats there are.
    """
    flats = tables.flats.where(all_present(FLAT_FEATURES)).select("id", *FLAT_FEATURES)
    removals = join_flats(distinct_listings(tables.advertisement.where(F.col("days_exposition").isNotNull())), flats)
    none = F.lit(None)
    removals = removals.select(*FLAT_FEATURES, E.removal_date().alias("day"), "id", "last_price", none.cast("long").alias("sale_id"))
    sold = sales.where(all_present(FLAT_FEATURES)).select(
        *FLAT_FEATURES, F.col("sale_date").alias("day"), none.cast("long").alias("id"), none.cast("double").alias("last_price"), "sale_id"
    )
    days = removals.union(sold).groupBy(*FLAT_FEATURES, "day").agg(
        F.max("id").alias("id"), F.max_by("last_price", "id").alias("last_price"), F.min("sale_id").alias("sale_id")
    )
    listing = F.struct("id", "last_price", "day")
    open_listing = F.when(F.col("sale_id").isNull(), listing)  # the day ends with a removal
    before = F.lag(open_listing).over(Window.partitionBy(*FLAT_FEATURES).orderBy("day"))
    match = F.when(F.col("id").isNotNull(), listing).otherwise(before)
    matches = days.select("sale_id", "day", match.alias("match")).where("sale_id IS NOT NULL")
    waited = F.date_diff("day", "match.day").cast("long")
    matches = matches.select("sale_id", "match.id", "match.last_price", waited.alias("days_to_sale")).where(F.col("days_to_sale") <= max_days)
    discount = F.when((F.col("sale_price") > 0) & (F.col("last_price") > 0), (1 - F.col("sale_price") / F.col("last_price")) * 100)
    return sales.select("sale_id", "sale_price").join(matches, "sale_id", "left").select("sale_id", "id", "days_to_sale", discount.alias("discount_pct"))


def realised_price_by_band(sales: DataFrame, tables: ListingTables) -> DataFrame:
    """How many removed listings ended in a registered sale, and at what discount, per region and time on the market.

    Over clean town listings of 2015-2018; sales are matched among all listings first.
    The median reads its rows twice, so the few columns it needs are kept and sales are matched once.
    """
    keys = ["region", "activity_category"]
    matched = match_sales_to_listings(sales, tables).where("id IS NOT NULL").select("id", F.lit(True).alias("sold"), "discount_pct")
    rows = activity_rows(tables).where(F.col("days_exposition").isNotNull()).join(matched, "id", "left")
    counts = aggregate_with_percentiles(
        materialize(rows.select(*keys, "sold", "discount_pct")),
        keys,
        [F.count(F.lit(1)).alias("removed_count"), F.count("sold").alias("sold_count")],
        {"median_discount_pct": median("discount_pct")},
    )
    return counts.select(
        *keys, "removed_count", "sold_count", E.percent("sold_count", "removed_count").alias("sold_pct"), "median_discount_pct"
    ).orderBy("region", E.activity_order())
