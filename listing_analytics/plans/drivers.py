"""What goes with a longer or shorter time on the market, one attribute at a time and all together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.operators.hazards import hazard_ratios
from listing_analytics.operators.rank_correlation import rank_correlations
from listing_analytics.plans.activity import activity_rows
from listing_analytics.plans.inventory import DEFAULT_EXTRACT_END
from listing_analytics.sources.tables import ListingTables

ATTRIBUTES = ["price_per_sqm", "total_area", "rooms", "balcony", "ceiling_height", "floor"]
FACTORS = ["price_per_sqm", "total_area", "balcony", "first_floor", "last_floor"]


def time_on_market_drivers(tables: ListingTables) -> DataFrame:
    """Spearman's correlation of six attributes with the days on the market, per region.

    Over clean town listings of 2015-2018 that were removed.  Positive means that
    higher values go with a longer time on the market.
    """
    rows = activity_rows(tables).where(F.col("days_exposition").isNotNull())
    found = rank_correlations(rows.select("region", "days_exposition", *ATTRIBUTES), ATTRIBUTES, "days_exposition", ["region"])
    return found.select("region", "attribute", F.col("row_count").alias("listing_count"), "rank_correlation")


def removal_hazard_ratios(tables: ListingTables, extract_end=DEFAULT_EXTRACT_END) -> DataFrame:
    """How much each factor speeds up removal when the others stay equal, per region.

    Over clean town listings of 2015-2018 with a price and an area; those still active
    at ``extract_end`` count as not yet removed.  Price per square metre and area are
    taken as base-2 logarithms, so their ratios are per doubling; a balcony, the first and
    the last floor count as yes or no, unknown ones as no.
    """
    waiting = F.date_diff(F.lit(E.as_date(extract_end)), "first_day_exposition").cast("double")
    rows = activity_rows(tables).where("last_price > 0 AND total_area > 0").select(
        "region",
        F.coalesce("days_exposition", waiting).alias("time"),
        F.col("days_exposition").isNotNull().alias("removed"),
        F.log2("price_per_sqm").alias("price_per_sqm"),
        F.log2("total_area").alias("total_area"),
        F.coalesce((F.col("balcony") >= 1).cast("double"), F.lit(0.0)).alias("balcony"),
        F.col("is_first_floor").cast("double").alias("first_floor"),
        F.col("is_last_floor").cast("double").alias("last_floor"),
    )
    return hazard_ratios(rows.where("time >= 0"), "time", "removed", FACTORS, "region")
