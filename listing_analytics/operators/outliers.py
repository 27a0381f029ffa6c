"""Outlier limits by exact discrete percentiles, and the rules that use them.

The limits always come from the whole ``flats`` table, before any other
filter.  They form a one-row DataFrame, which is broadcast to the flats (its
size is fixed at one row whatever the table size).  They are computed once
and written as a one-row table to the checkpoint folder, so every later use
(each clean-listing report reads them) is a scan of one tiny file.

Rules, all strict: ``total_area`` below its p99 (NULL area fails, zero
passes); ``rooms`` and ``balcony`` below their p99 or NULL; ``ceiling_height``
strictly between its p1 and p99, or NULL.  A NULL limit fails every non-NULL
value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.operators.checkpoints import materialize
from listing_analytics.operators.percentiles import Percentile, exact_percentiles

# Output names of the five limits and the percentile that defines each.
LIMITS = {
    "total_area_limit": Percentile("total_area", 0.99, "disc"),
    "rooms_limit": Percentile("rooms", 0.99, "disc"),
    "balcony_limit": Percentile("balcony", 0.99, "disc"),
    "ceiling_height_limit_h": Percentile("ceiling_height", 0.99, "disc"),
    "ceiling_height_limit_l": Percentile("ceiling_height", 0.01, "disc"),
}

FLAG_COLUMNS = ["fails_area", "fails_rooms", "fails_balcony", "fails_ceiling"]


def outlier_limits(flats: DataFrame) -> DataFrame:
    """One row with the five limits; NULL where a column has no value."""
    limits = exact_percentiles(flats, LIMITS)
    one_row = flats.sparkSession.range(1).select(F.lit(1).alias("__one"))
    row = one_row.join(limits, F.lit(True), "left").select(
        *[F.col(name).cast("double").alias(name) for name in LIMITS]
    )
    return materialize(row)


def _passes(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def failure_flags() -> dict[str, Column]:
    """Rule failures as columns over a row holding flat values and the limits."""
    area, rooms, balcony, ceiling = (
        F.col("total_area"),
        F.col("rooms"),
        F.col("balcony"),
        F.col("ceiling_height"),
    )
    return {
        "fails_area": ~_passes(area < F.col("total_area_limit")),
        "fails_rooms": rooms.isNotNull() & ~_passes(rooms < F.col("rooms_limit")),
        "fails_balcony": balcony.isNotNull() & ~_passes(balcony < F.col("balcony_limit")),
        "fails_ceiling": ceiling.isNotNull()
        & ~_passes((ceiling > F.col("ceiling_height_limit_l")) & (ceiling < F.col("ceiling_height_limit_h"))),
    }


def with_limits(flats: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Attaches the one-row limits to every flat (a broadcast of one row)."""
    if limits is None:
        limits = outlier_limits(flats)
    return flats.crossJoin(F.broadcast(limits))


def outlier_flags(flats: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Per flat: which rule it fails, and ``kept`` when it fails none."""
    flags = failure_flags()
    kept = ~(flags["fails_area"] | flags["fails_rooms"] | flags["fails_balcony"] | flags["fails_ceiling"])
    return with_limits(flats, limits).select(
        "id", *[flags[name].alias(name) for name in FLAG_COLUMNS], kept.alias("kept")
    )


def kept_condition() -> Column:
    flags = failure_flags()
    return ~(flags["fails_area"] | flags["fails_rooms"] | flags["fails_balcony"] | flags["fails_ceiling"])


def flats_without_outliers(flats: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Flats that pass all four rules, with their columns unchanged."""
    return with_limits(flats, limits).where(kept_condition()).select(*flats.columns)
