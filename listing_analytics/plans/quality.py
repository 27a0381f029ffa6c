"""Data-quality reports: quarantines of listing and flat problems, unmatched
lookup keys, repeated rows, settlement name variants and price outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.operators.listings import join_flats
from listing_analytics.operators.name_matching import similar_names
from listing_analytics.operators.outliers import kept_condition, with_limits
from listing_analytics.operators.percentiles import Percentile, exact_percentiles
from listing_analytics.plans.inventory import DEFAULT_EXTRACT_END
from listing_analytics.sources.tables import ListingTables


def _issue_rows(df: DataFrame, issues: dict[str, Column]) -> DataFrame:
    """One row per id and issue whose condition holds (NULL conditions do not)."""
    tagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in issues.items()])
    return (
        df.select("id", F.explode(F.filter(tagged, lambda x: x.isNotNull())).alias("issue"))
    )


def listing_quality_issues(tables: ListingTables, extract_end=DEFAULT_EXTRACT_END) -> DataFrame:
    """Every listing problem, one row per listing id and issue."""
    end = E.as_date(extract_end)
    per_id = tables.advertisement.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("first_day_exposition").alias("first_day_exposition"),
        F.first("days_exposition").alias("days_exposition"),
        F.first("last_price").alias("last_price"),
    )
    flats = tables.flats.select("id", F.lit(True).alias("_has_flat"))
    rows = per_id.join(flats, "id", "left")
    days, price = F.col("days_exposition"), F.col("last_price")
    issues = {
        "repeated_row": F.col("_rows") > 1,
        "no_flat": F.col("_has_flat").isNull(),
        "price_missing": price.isNull(),
        "price_not_positive": price <= 0,
        "duration_negative": days < 0,
        "duration_zero": days == 0,
        "duration_fractional": days != F.floor(days),
        "published_after_extract": F.col("first_day_exposition") > F.lit(end),
    }
    return _issue_rows(rows, issues)


def flat_quality_issues(tables: ListingTables) -> DataFrame:
    """Every flat problem, unmatched lookups and outliers included, one row per flat and issue."""
    flats = (
        with_limits(tables.flats)
        .join(tables.city.select("city_id", F.lit(True).alias("_city_found")), "city_id", "left")
        .join(tables.settlement_type.select("type_id", F.lit(True).alias("_type_found")), "type_id", "left")
    )
    area = F.col("total_area")
    issues = {
        "city_missing": F.col("city_id").isNull(),
        "city_unknown": F.col("city_id").isNotNull() & F.col("_city_found").isNull(),
        "type_missing": F.col("type_id").isNull(),
        "type_unknown": F.col("type_id").isNotNull() & F.col("_type_found").isNull(),
        "area_missing": area.isNull(),
        "area_not_positive": area <= 0,
        "floor_above_total": F.col("floor") > F.col("floors_total"),
        "outlier": ~kept_condition(),
    }
    return _issue_rows(flats, issues)


def unmatched_reference_keys(tables: ListingTables) -> DataFrame:
    """Settlement and kind keys used by flats but absent from the lookups, with flat counts.

    Flats are counted per key first, so only one row per key value reaches the
    anti-join; NULL keys never match and form their own row.
    """
    def unmatched(kind: str, key: str, lookup: DataFrame) -> DataFrame:
        per_key = tables.flats.groupBy(key).agg(F.count(F.lit(1)).alias("flat_count"))
        missing = per_key.join(lookup.select(key), key, "left_anti")
        return missing.select(F.lit(kind).alias("key_kind"), F.col(key).alias("key_value"), "flat_count")

    return unmatched("city", "city_id", tables.city).unionByName(
        unmatched("type", "type_id", tables.settlement_type)
    )


def repeated_listing_rows(tables: ListingTables) -> DataFrame:
    """Listing ids with two or more rows, and their number of rows."""
    return (
        tables.advertisement.groupBy("id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= 2)
    )


def flats_without_listing(tables: ListingTables) -> DataFrame:
    """Flats whose id occurs in no listing row.

    Listing ids are de-duplicated before the anti-join, so copies of one id
    collapse in the map-side aggregation instead of piling into one task.
    """
    listed = tables.advertisement.select("id").distinct()
    return tables.flats.select("id", "city_id", "type_id").join(listed, "id", "left_anti")


def settlement_name_variants(tables: ListingTables) -> DataFrame:
    """Settlement rows whose names collide once white space, case and ё/е are ignored."""
    named = tables.city.select("city_id", "city", E.normalized_name("city").alias("normalized_name")).where(
        F.col("normalized_name").isNotNull()
    )
    counts = named.groupBy("normalized_name").agg(F.count(F.lit(1)).alias("variant_count"))
    return (
        named.join(counts.where(F.col("variant_count") > 1), "normalized_name")
        .select("city_id", "city", "normalized_name", "variant_count")
    )


def settlement_name_typos(tables: ListingTables, max_edits: int = 1) -> DataFrame:
    """Pairs of settlements whose normalized names are one to ``max_edits`` edits apart, with their flats.

    The row with fewer flats comes first as the likely typo; of equal ones, the
    greater key.  Settlements without a name are similar to none.
    """
    flats = tables.flats.groupBy("city_id").agg(F.count(F.lit(1)).alias("flat_count"))
    cities = (
        tables.city.join(flats, "city_id", "left")
        .withColumn("name", E.normalized_name("city"))
        .select("name", F.struct(F.coalesce("flat_count", F.lit(0)).alias("flat_count"), "city_id", "city").alias("row"))
    )
    pairs = (
        similar_names(cities, max_edits)
        .join(cities.select(F.col("name").alias("shorter"), F.col("row").alias("a")), "shorter")
        .join(cities.select(F.col("name").alias("longer"), F.col("row").alias("b")), "longer")
    )
    fewer = F.col("a.flat_count") < F.col("b.flat_count")
    tie = (F.col("a.flat_count") == F.col("b.flat_count")) & (F.col("a.city_id") > F.col("b.city_id"))
    typo, other = F.when(fewer | tie, F.col("a")).otherwise(F.col("b")), F.when(fewer | tie, F.col("b")).otherwise(F.col("a"))
    return pairs.select(typo.alias("typo"), other.alias("other"), "edits").select(
        "typo.city_id",
        "typo.city",
        "typo.flat_count",
        F.col("other.city_id").alias("similar_city_id"),
        F.col("other.city").alias("similar_city"),
        F.col("other.flat_count").alias("similar_flat_count"),
        "edits",
    )


def price_outlier_listings(tables: ListingTables) -> DataFrame:
    """Listings whose unit price is at or beyond the exact 1st or 99th percentile."""
    rows = (
        join_flats(tables.listings, tables.flats.select("id", "total_area"))
        .select("id", E.price_per_sqm().alias("price_per_sqm"))
        .where(F.col("price_per_sqm").isNotNull())
    )
    limits = exact_percentiles(
        rows,
        {"_low": Percentile("price_per_sqm", 0.01, "disc"), "_high": Percentile("price_per_sqm", 0.99, "disc")},
    )
    price = F.col("price_per_sqm")
    side = F.when(price <= F.col("_low"), F.lit("low")).when(price >= F.col("_high"), F.lit("high"))
    return (
        rows.crossJoin(F.broadcast(limits))
        .select("id", "price_per_sqm", side.alias("side"))
        .where(F.col("side").isNotNull())
    )
