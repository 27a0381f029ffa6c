"""Unit-price and duration quantiles per region, exact and approximate.

The exact report ranks values with the distributed exact percentile
operator; the approximate ones read one bounded-memory sketch per group,
whose rank error is at most ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.operators.percentiles import Percentile, aggregate_with_percentiles, approx_percentiles
from listing_analytics.sources.tables import ListingTables, distinct_listings

# Probabilities of the exact quantile report, by output column.
EXACT_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Deciles of the approximate unit-price report.
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def regional_unit_prices(tables: ListingTables) -> DataFrame:
    """Distinct listings with a flat in a known settlement: region and defined unit price."""
    flats = tables.flats.select("id", "city_id", "total_area").join(tables.city, "city_id")
    return (
        tables.listings.join(flats, "id")
        .select("id", E.region("city").alias("region"), E.price_per_sqm().alias("price_per_sqm"))
        .where(F.col("price_per_sqm").isNotNull())
    )


def unit_price_quantiles_by_region(tables: ListingTables) -> DataFrame:
    """Exact discrete quartiles and 1st/99th percentiles of unit price per region."""
    rows = regional_unit_prices(tables)
    specs = {name: Percentile("price_per_sqm", p, "disc") for name, p in EXACT_QUANTILES.items()}
    stats = aggregate_with_percentiles(rows, ["region"], [F.count(F.lit(1)).alias("listing_count")], specs)
    return stats.select("region", "listing_count", *EXACT_QUANTILES)


def approx_unit_price_quantiles(tables: ListingTables, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of unit price per region."""
    return approx_percentiles(
        regional_unit_prices(tables), "price_per_sqm", DECILES, by=["region"], accuracy=accuracy
    ).select("region", "q", "value")


def approx_median_days_by_region(tables: ListingTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median days on the market per region and settlement kind."""
    flats = (
        tables.flats.select("id", "city_id", "type_id")
        .join(tables.city, "city_id")
        .join(tables.settlement_type, "type_id")
    )
    rows = (
        distinct_listings(tables.advertisement.where(F.col("days_exposition").isNotNull()))
        .join(flats, "id")
        .select(E.region("city").alias("region"), "type", "days_exposition")
    )
    return rows.groupBy("region", "type").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.percentile_approx("days_exposition", 0.5, accuracy).alias("approx_median_days"),
    )
