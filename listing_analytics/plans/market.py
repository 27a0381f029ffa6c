"""Dashboard tables: the listing slice under the dashboard filters and its summaries.

The dashboard has three optional filters: a publication date range, a housing
class (studio, 1, 2, 3+ rooms, unknown) and a settlement.  ``market_slice``
applies them to one row per listing that has a flat; the summaries group that
slice by calendar month, housing class or settlement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.operators.listings import join_flats, with_lookups
from listing_analytics.operators.percentiles import aggregate_with_percentiles, median
from listing_analytics.sources.tables import ListingTables, distinct_listings

SLICE_COLUMNS = [
    "id",
    "first_day_exposition",
    "days_exposition",
    "last_price",
    "total_area",
    "rooms",
    "room_class",
    "city",
    "type",
    "price_per_sqm",
    "is_active",
]

SUMMARY_COLUMNS = ["listing_count", "active_count", "avg_price_per_sqm", "avg_area", "median_days"]


def _names(values) -> list[str]:
    """A single name or number, or several, as a list of names."""
    several = isinstance(values, (list, tuple, set, frozenset))
    return [str(value) for value in (values if several else [values])]


def market_slice(
    tables: ListingTables,
    date_from=None,
    date_to=None,
    room_classes=None,
    cities=None,
) -> DataFrame:
    """Row-level listings under the dashboard's optional filters (all off by default)."""
    ads = tables.advertisement
    if date_from is not None:
        ads = ads.where(F.col("first_day_exposition") >= F.lit(E.as_date(date_from)))
    if date_to is not None:
        ads = ads.where(F.col("first_day_exposition") <= F.lit(E.as_date(date_to)))
    flats = with_lookups(tables.flats, tables).withColumn("room_class", E.room_class())
    if room_classes is not None:
        flats = flats.where(F.col("room_class").isin(_names(room_classes)))
    if cities is not None:
        flats = flats.where(F.col("city").isin(_names(cities)))
    return _with_derived(join_flats(distinct_listings(ads), flats)).select(*SLICE_COLUMNS)


def _with_derived(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("price_per_sqm", E.price_per_sqm())
    return rows.withColumn("is_active", F.col("days_exposition").isNull())


def market_summary(slice_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Listings, active listings, mean unit price, mean area and median days per group."""
    stats = aggregate_with_percentiles(
        slice_rows,
        keys,
        [
            F.count(F.lit(1)).alias("listing_count"),
            F.count_if("is_active").cast("long").alias("active_count"),
            E.round_half_up(E.exact_mean("price_per_sqm"), 0).alias("avg_price_per_sqm"),
            E.round_half_up(E.exact_mean("total_area"), 1).alias("avg_area"),
        ],
        {"median_days": median("days_exposition")},
    )
    return stats.select(*keys, *SUMMARY_COLUMNS)


def market_summary_by_month(tables: ListingTables, **filters) -> DataFrame:
    rows = market_slice(tables, **filters).withColumn("publish_month", E.month_start("first_day_exposition"))
    return market_summary(rows, ["publish_month"]).orderBy("publish_month")


def market_summary_by_room_class(tables: ListingTables, **filters) -> DataFrame:
    return market_summary(market_slice(tables, **filters), ["room_class"])


def market_summary_by_settlement(tables: ListingTables, **filters) -> DataFrame:
    return market_summary(market_slice(tables, **filters), ["city", "type"])


def housing_type_summary(tables: ListingTables, room_classes=None, date_from=None, date_to=None, cities=None) -> DataFrame:
    """The dashboard's housing-type filter and the summary it drives.

    The slice is filtered by ``room_classes`` (and the other dashboard
    filters) and summarised per housing class and publication month, with each
    class's share of the filtered listings of that month.
    """
    rows = market_slice(
        tables, date_from=date_from, date_to=date_to, room_classes=room_classes, cities=cities
    ).withColumn("publish_month", E.month_start("first_day_exposition"))
    keys = ["publish_month", "room_class"]
    summary = market_summary(rows, keys)
    month_total = F.sum("listing_count").over(Window.partitionBy("publish_month"))
    return summary.select(
        *keys, *SUMMARY_COLUMNS, E.percent("listing_count", month_total).alias("month_share_pct")
    ).orderBy("publish_month", "room_class")


def dashboard_table(tables: ListingTables) -> DataFrame:
    """The unfiltered dashboard listing table with its publication month."""
    return market_slice(tables).withColumn("publish_month", E.month_start("first_day_exposition"))


def dashboard_table_by_month(tables: ListingTables, months: list | None = None) -> DataFrame:
    """The dashboard listing table, or only some publication months of it, arranged for saving by month.

    That leaves few files per month, and large months in several tasks.  Names and derived
    columns are added last, so that the rows are narrow while they are shuffled.
    """
    flats = tables.flats.select("id", "city_id", "type_id", "total_area", "rooms")
    rows = join_flats(tables.listings, flats).withColumn("publish_month", E.month_start("first_day_exposition"))
    if months is not None:
        rows = rows.where(F.col("publish_month").isin(months))
    rows = with_lookups(rows.repartitionByRange("publish_month", "id"), tables)
    return _with_derived(rows.withColumn("room_class", E.room_class())).select(*SLICE_COLUMNS, "publish_month")


def top_settlements_by_listings(tables: ListingTables, k: int = 20) -> DataFrame:
    """The ``k`` settlement names with most listings, with active share and mean unit price."""
    flats = tables.flats.select("id", "city_id", "total_area").join(tables.city, "city_id")
    rows = join_flats(tables.listings, flats)
    per_city = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count_if(F.col("days_exposition").isNull()).alias("_active"),
        E.round_half_up(E.exact_mean(E.price_per_sqm()), 0).alias("avg_price_per_sqm"),
    )
    order = [F.desc("listing_count"), F.asc_nulls_last("city")]
    top = per_city.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank_num"),
        "city",
        "listing_count",
        E.percent("_active", "listing_count").alias("active_pct"),
        "avg_price_per_sqm",
    )


def listing_counts_by_kind_and_year(tables: ListingTables) -> DataFrame:
    """Listings per settlement kind name and publication year, with the active share."""
    flats = tables.flats.select("id", "type_id").join(tables.settlement_type, "type_id", "left")
    rows = join_flats(tables.listings, flats)
    return (
        rows.groupBy("type", F.year("first_day_exposition").cast("long").alias("publication_year"))
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.count_if(F.col("days_exposition").isNull()).alias("_active"),
        )
        .select("type", "publication_year", "listing_count", E.percent("_active", "listing_count").alias("active_pct"))
    )


def listing_counts_by_normalized_settlement(tables: ListingTables) -> DataFrame:
    """Listings and mean unit price per settlement after merging name variants."""
    flats = tables.flats.select("id", "city_id", "total_area").join(tables.city, "city_id")
    rows = join_flats(tables.listings, flats)
    return rows.groupBy(E.normalized_name("city").alias("normalized_name")).agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count_if(F.col("days_exposition").isNull()).cast("long").alias("active_count"),
        E.round_half_up(E.exact_mean(E.price_per_sqm()), 0).alias("avg_price_per_sqm"),
    )
