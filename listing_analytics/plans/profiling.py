"""Profiles of the four tables: overviews, previews, counts and numeric statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.operators import outliers as O
from listing_analytics.operators.listings import join_flats
from listing_analytics.operators.percentiles import Percentile, aggregate_with_percentiles, median
from listing_analytics.sources.tables import ListingTables, distinct_listings, read_table

OVERVIEW_COLUMNS = ["total_count", "null_count", "desc_percent", "max_date", "min_date"]


def _overview(listings: DataFrame) -> DataFrame:
    active = F.col("days_exposition").isNull()
    counts = listings.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(active).cast("long").alias("null_count"),
        F.max("first_day_exposition").alias("max_date"),
        F.min("first_day_exposition").alias("min_date"),
    )
    active_pct = E.percent("null_count", "total_count")
    closed = (F.lit(100).cast("decimal(20,2)") - active_pct.cast("decimal(20,2)")).cast("double")
    return counts.select(
        "total_count", "null_count", closed.alias("desc_percent"), "max_date", "min_date"
    )


def listing_overview(tables: ListingTables) -> DataFrame:
    """Total and still-active listings that have a flat, closed percentage and date range."""
    listings = join_flats(tables.listings, tables.flats.select("id"), "left_semi")
    return _overview(listings)


def listing_overview_for_city(tables: ListingTables, city_name: str = E.CORE_CITY) -> DataFrame:
    """The listing overview for flats in the settlement(s) with exactly this stored name."""
    ids = tables.flats.select("id", "city_id").join(
        tables.city.where(F.col("city") == F.lit(city_name)).select("city_id"), "city_id", "left_semi"
    )
    listings = join_flats(tables.listings, ids.select("id"), "left_semi")
    return _overview(listings)


def flats_preview(tables: ListingTables, n: int = 1000) -> DataFrame:
    """The ``n`` flats with the smallest id, all columns as stored."""
    return tables.flats.orderBy("id").limit(n)


def city_directory(tables: ListingTables, n: int = 1000) -> DataFrame:
    """The first ``n`` settlements in code point order of the name, NULL names last."""
    return tables.city.orderBy(F.asc_nulls_last("city"), F.asc("city_id")).limit(n).select("city_id", "city")


def settlement_type_counts(tables: ListingTables) -> DataFrame:
    """Flats per settlement kind name; NULL and unmatched kinds form one NULL group.

    Flats are counted per ``type_id`` first (a map-side combined aggregate), so
    only one row per key reaches the lookup join.
    """
    per_key = tables.flats.groupBy("type_id").agg(F.count(F.lit(1)).alias("n"))
    named = per_key.join(tables.settlement_type, "type_id", "left")
    return named.groupBy("type").agg(F.sum("n").cast("long").alias("flat_count")).select("flat_count", "type")


def settlement_type_counts_by_city(tables: ListingTables) -> DataFrame:
    """Flats per settlement name and kind name, names compared exactly as stored."""
    per_key = tables.flats.groupBy("city_id", "type_id").agg(F.count(F.lit(1)).alias("n"))
    named = per_key.join(tables.city, "city_id", "left").join(tables.settlement_type, "type_id", "left")
    return named.groupBy("city", "type").agg(F.sum("n").cast("long").alias("flat_count"))


def exposure_stats(tables: ListingTables) -> DataFrame:
    """Max, min, mean and median days listed over all distinct listings."""
    listings = tables.listings
    days = F.col("days_exposition")
    stats = aggregate_with_percentiles(
        listings,
        [],
        [
            F.max(days).alias("max_days_exposition"),
            F.min(days).alias("min_days_exposition"),
            E.round_half_up(E.exact_mean(days), 2).alias("avg_days_exposition"),
        ],
        {"median_days_exposition": median("days_exposition")},
    )
    return stats.select(
        "max_days_exposition", "min_days_exposition", "avg_days_exposition", "median_days_exposition"
    )


def price_per_sqm_stats(tables: ListingTables) -> DataFrame:
    """Min, max, mean and median price per m² over listings with positive price and area."""
    rows = (
        distinct_listings(tables.advertisement.where(F.col("last_price") > 0))
        .join(tables.flats.where(F.col("total_area") > 0).select("id", "total_area"), "id")
        .select((F.col("last_price") / F.col("total_area")).alias("sqm_price"))
    )
    stats = aggregate_with_percentiles(
        rows,
        [],
        [
            E.round_half_up(F.min("sqm_price"), 2).alias("min_sqm_price"),
            E.round_half_up(F.max("sqm_price"), 2).alias("max_sqm_price"),
            E.round_half_up(E.exact_mean("sqm_price"), 2).alias("avg_sqm_price"),
        ],
        {"_median": median("sqm_price")},
    )
    return stats.select(
        "min_sqm_price",
        "max_sqm_price",
        "avg_sqm_price",
        E.round_half_up("_median", 2).alias("median_sqm_price"),
    )


# Attributes profiled by numeric_profile, each with the test for a valid value.
PROFILE_METRICS = {
    "total_area": lambda c: c > 0,
    "rooms": lambda c: c >= 0,
    "balcony": lambda c: c >= 0,
    "ceiling_height": lambda c: c > 0,
    "floor": lambda c: c >= 0,
}


def numeric_profile(tables: ListingTables) -> DataFrame:
    """Min, max, mean, median and p99 of five flat attributes, one row per attribute.

    One scan: each attribute is masked to its valid values, aggregated in a
    single pass, and the one-row result is reshaped to five rows.
    """
    masked = tables.flats.select(
        *[F.when(valid(F.col(c)), F.col(c)).alias(c) for c, valid in PROFILE_METRICS.items()]
    )
    aggregates = [
        agg
        for c in PROFILE_METRICS
        for agg in (
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            E.exact_mean(c).alias(f"{c}__avg"),
        )
    ]
    specs = {}
    for c in PROFILE_METRICS:
        specs[f"{c}__median"] = median(c)
        specs[f"{c}__p99"] = Percentile(c, 0.99, "cont")
    wide = aggregate_with_percentiles(masked, [], aggregates, specs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("metric"),
                E.round_half_up(F.col(f"{c}__min"), 2).alias("min_value"),
                E.round_half_up(F.col(f"{c}__max"), 2).alias("max_value"),
                E.round_half_up(F.col(f"{c}__avg"), 2).alias("avg_value"),
                E.round_half_up(F.col(f"{c}__median"), 2).alias("median"),
                E.round_half_up(F.col(f"{c}__p99"), 2).alias("p99"),
            )
            for c in PROFILE_METRICS
        ]
    )
    return wide.select(F.inline(rows))


def outlier_limits(tables: ListingTables) -> DataFrame:
    """The five exact percentile limits over the whole flats table."""
    return O.outlier_limits(tables.flats)


def flats_without_outliers(tables: ListingTables) -> DataFrame:
    """Flats that pass every outlier rule."""
    return O.flats_without_outliers(tables.flats)


def outlier_flags(tables: ListingTables) -> DataFrame:
    """Per flat, the rules it fails and whether it is kept."""
    return O.outlier_flags(tables.flats)


# Rules of outlier_rule_impact, in report order, with their flag columns.
RULES = {"area": "fails_area", "rooms": "fails_rooms", "balcony": "fails_balcony", "ceiling": "fails_ceiling"}


def outlier_rule_impact(tables: ListingTables) -> DataFrame:
    """How many flats each rule removes, alone and as the only failing rule."""
    flags = O.outlier_flags(tables.flats)
    failing_count = sum(F.col(f).cast("int") for f in RULES.values())
    aggs = [F.count(F.lit(1)).alias("_total"), F.count_if("kept").alias("_kept")]
    for rule, flag in RULES.items():
        aggs.append(F.count_if(flag).alias(f"_{rule}"))
        aggs.append(F.count_if(F.col(flag) & (failing_count == 1)).alias(f"_{rule}_only"))
    counts = flags.agg(*aggs)
    entries = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.col(f"_{rule}").cast("long").alias("failing"),
            F.col(f"_{rule}_only").cast("long").alias("failing_only"),
        )
        for rule in RULES
    ]
    entries.append(
        F.struct(
            F.lit("kept").alias("rule"),
            F.col("_kept").cast("long").alias("failing"),
            F.lit(0).cast("long").alias("failing_only"),
        )
    )
    rows = counts.select("_total", F.inline(F.array(*entries)))
    return rows.select("rule", "failing", "failing_only", E.percent("failing", "_total").alias("failing_pct"))


def flat_settlement_lookup(tables: ListingTables) -> DataFrame:
    """Every flat with its settlement and kind names; unmatched keys give NULL names."""
    flats = tables.flats
    return (
        flats.join(tables.city, "city_id", "left")
        .join(tables.settlement_type, "type_id", "left")
        .select(*flats.columns, "city", "type")
    )


def flat_position_flags(tables: ListingTables) -> DataFrame:
    """Studio, first-floor and last-floor flags for every flat."""
    return tables.flats.select(
        "id",
        E.is_studio().alias("is_studio"),
        E.is_first_floor().alias("is_first_floor"),
        E.is_last_floor().alias("is_last_floor"),
    )


def typed_table_scan(spark, location: str, name: str) -> DataFrame:
    """Rows read and distinct non-NULL keys of one table read with its declared types.

    Before the counts are planned, every row is read once with all declared
    columns cast (a ``noop`` write, which evaluates each column), so an
    uncastable value anywhere in the table fails the job rather than being
    pruned away by the count.
    """
    table = read_table(spark, location, name)
    table.write.format("noop").mode("overwrite").save()
    key = table.columns[0]
    return table.agg(
        F.lit(name).alias("name"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct(key).cast("long").alias("distinct_keys"),
    )
