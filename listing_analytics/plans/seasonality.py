"""Publication and removal seasonality of clean town listings of 2015-2018.

The listings are those of the activity report without the settlement
condition: unmatched and NULL ``city_id`` stay.  A listing's removal time is
its publication date at midnight plus ``days_exposition`` days.

Publications and removals come from one pass: every listing is turned into a
publication event and, when removed, a removal event; a single aggregation
then counts both per month.  Windows (shares, ranks, running totals) run over
the aggregated months only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.operators.listings import DEFAULT_PERIOD, clean_listing_rows
from listing_analytics.sources.tables import ListingTables

SEASONALITY_COLUMNS = [
    "month_num",
    "month_name",
    "publish_count",
    "publish_share_pct",
    "removal_count",
    "removal_share_pct",
    "avg_price_per_sqm_pub",
    "avg_area_pub",
    "avg_price_per_sqm_rem",
    "avg_area_rem",
    "publish_rank",
    "removal_rank",
]


def lifecycle_rows(
    tables: ListingTables, period=DEFAULT_PERIOD, require_city: bool = False, kind: str | None = E.TOWN_KIND
) -> DataFrame:
    """Row-level clean listings with publication and removal dates and unit price.

    ``kind=None`` takes every matched settlement kind instead of towns only.
    """
    rows = clean_listing_rows(tables, period=period, kind=kind, require_city=require_city)
    return rows.select(
        "id",
        "first_day_exposition",
        "days_exposition",
        E.removal_date().alias("removal_date"),
        E.price_per_sqm().alias("price_per_sqm"),
        "total_area",
        E.region("city").alias("region"),
        "type",
    )


def listing_lifecycle(tables: ListingTables) -> DataFrame:
    """Publication and removal times per clean town listing, as seasonality uses them.

    Unmatched and NULL settlement keys stay, as in the seasonality report.
    """
    rows = clean_listing_rows(tables, require_city=False)
    removal = E.removal_time()
    return rows.select(
        "id",
        E.month_start("first_day_exposition").alias("publish_month"),
        F.month("first_day_exposition").cast("long").alias("publish_month_num"),
        removal.alias("removal_time"),
        E.month_start(removal.cast("date")).alias("removal_month"),
        F.month(removal.cast("date")).cast("long").alias("removal_month_num"),
        E.price_per_sqm().alias("price_per_sqm"),
        "total_area",
    )


def _events(rows: DataFrame, period=DEFAULT_PERIOD, removal_in_period: bool = True) -> DataFrame:
    """One publication event per listing and one removal event per removed listing.

    Columns: ``kind`` ('pub' or 'rem'), ``event_date`` and the listing's measures.
    With ``removal_in_period`` only removals dated inside ``period`` are kept.
    """
    removal_ok = F.col("removal_date").isNotNull()
    if removal_in_period:
        removal_ok = removal_ok & E.year_range_filter("removal_date", *period)
    events = F.array(
        F.struct(F.lit("pub").alias("kind"), F.col("first_day_exposition").alias("event_date")),
        F.when(removal_ok, F.struct(F.lit("rem").alias("kind"), F.col("removal_date").alias("event_date"))),
    )
    return (
        rows.select("*", F.explode(events).alias("event"))
        .where(F.col("event").isNotNull())
        .select("*", F.col("event.kind").alias("kind"), F.col("event.event_date").alias("event_date"))
        .drop("event")
    )


def _month_measures(events: DataFrame, keys: list[str]) -> DataFrame:
    """Counts, mean unit price and mean area of publications and removals per group."""
    pub = F.col("kind") == "pub"
    rem = F.col("kind") == "rem"
    return events.groupBy(*keys).agg(
        F.count_if(pub).cast("long").alias("publish_count"),
        F.count_if(rem).cast("long").alias("removal_count"),
        E.round_half_up(E.exact_mean(F.when(pub, F.col("price_per_sqm"))), 0).alias("avg_price_per_sqm_pub"),
        E.round_half_up(E.exact_mean(F.when(pub, F.col("total_area"))), 1).alias("avg_area_pub"),
        E.round_half_up(E.exact_mean(F.when(rem, F.col("price_per_sqm"))), 0).alias("avg_price_per_sqm_rem"),
        E.round_half_up(E.exact_mean(F.when(rem, F.col("total_area"))), 1).alias("avg_area_rem"),
    )


def _seasonality(rows: DataFrame, partition: list[str]) -> DataFrame:
    events = _events(rows).withColumn("month_num", F.month("event_date").cast("long"))
    months = _month_measures(events, [*partition, "month_num"]).where(F.col("publish_count") > 0)
    removal_count = F.when(F.col("removal_count") > 0, F.col("removal_count"))
    months = months.withColumn("removal_count", removal_count)
    within = Window.partitionBy(*partition)

    def share(c):
        return E.percent(c, F.sum(c).over(within))

    publish_rank = F.rank().over(Window.partitionBy(*partition).orderBy(F.desc("publish_count")))
    removal_rank = F.rank().over(
        Window.partitionBy(*partition).orderBy(F.desc_nulls_first("removal_count"))
    )
    return months.select(
        *partition,
        "month_num",
        E.month_name("month_num").alias("month_name"),
        "publish_count",
        share("publish_count").alias("publish_share_pct"),
        "removal_count",
        share("removal_count").alias("removal_share_pct"),
        "avg_price_per_sqm_pub",
        "avg_area_pub",
        "avg_price_per_sqm_rem",
        "avg_area_rem",
        publish_rank.cast("long").alias("publish_rank"),
        removal_rank.cast("long").alias("removal_rank"),
    ).orderBy(*partition, "month_num")


def monthly_seasonality(tables: ListingTables) -> DataFrame:
    """Publications against removals per month of year, years pooled."""
    return _seasonality(lifecycle_rows(tables), [])


def seasonality_by_region(tables: ListingTables) -> DataFrame:
    """The seasonality report within the core city and within the province."""
    return _seasonality(lifecycle_rows(tables, require_city=True), ["region"])


def seasonality_by_settlement_type(tables: ListingTables) -> DataFrame:
    """The seasonality report within each settlement kind, kinds compared exactly as stored.

    Clean listings of 2015-2018 of every matched kind (not only towns), with
    unmatched and NULL settlements kept as in the town report; shares and
    ranks are taken within the kind.
    """
    return _seasonality(lifecycle_rows(tables, kind=None), ["type"])


def publication_month_stats(tables: ListingTables) -> DataFrame:
    """Publications per month of year with mean unit price and mean area."""
    rows = lifecycle_rows(tables).withColumn("month_num", F.month("first_day_exposition").cast("long"))
    return (
        rows.groupBy("month_num")
        .agg(
            F.count(F.lit(1)).alias("publish_count"),
            E.round_half_up(E.exact_mean("price_per_sqm"), 0).alias("avg_price_per_sqm_pub"),
            E.round_half_up(E.exact_mean("total_area"), 1).alias("avg_area_pub"),
        )
        .orderBy("month_num")
    )


def removal_month_stats(tables: ListingTables, period=DEFAULT_PERIOD) -> DataFrame:
    """Removals dated inside the period per month of year of removal."""
    rows = lifecycle_rows(tables).where(
        F.col("removal_date").isNotNull() & E.year_range_filter("removal_date", *period)
    )
    return (
        rows.groupBy(F.month("removal_date").cast("long").alias("month_num"))
        .agg(
            F.count(F.lit(1)).alias("removal_count"),
            E.round_half_up(E.exact_mean("price_per_sqm"), 0).alias("avg_price_per_sqm_rem"),
            E.round_half_up(E.exact_mean("total_area"), 1).alias("avg_area_rem"),
        )
        .orderBy("month_num")
    )


def supply_demand_gap(seasonality: DataFrame) -> DataFrame:
    """Publications minus removals per month, as counts and as share points."""
    removal = F.coalesce(F.col("removal_count"), F.lit(0))
    removal_share = F.coalesce(F.col("removal_share_pct"), F.lit(0.0))
    points = F.col("publish_share_pct").cast("decimal(20,2)") - removal_share.cast("decimal(20,2)")
    return seasonality.select(
        "month_num",
        "month_name",
        (F.col("publish_count") - removal).cast("long").alias("gap_count"),
        E.round_half_up(points, 2).alias("gap_share_points"),
    ).orderBy("month_num")


def seasonal_price_spread(seasonality: DataFrame) -> DataFrame:
    """Spread of the monthly mean unit price over the year: publications, removals, pooled.

    Always three rows; prices are NULL where no month has any.
    """
    pub, rem = "avg_price_per_sqm_pub", "avg_price_per_sqm_rem"
    limits = seasonality.agg(
        F.min(pub).alias("pub_lo"), F.max(pub).alias("pub_hi"), F.min(rem).alias("rem_lo"), F.max(rem).alias("rem_hi")
    )
    series = [
        ("publication", F.col("pub_lo"), F.col("pub_hi")),
        ("removal", F.col("rem_lo"), F.col("rem_hi")),
        ("pooled", F.least("pub_lo", "rem_lo"), F.greatest("pub_hi", "rem_hi")),
    ]
    rows = [F.struct(F.lit(name).alias("series"), lo.alias("min_price"), hi.alias("max_price")) for name, lo, hi in series]
    per_series = limits.select(F.inline(F.array(*rows)))
    lo, hi = F.col("min_price"), F.col("max_price")
    spread = E.round_ratio((hi - lo) * 100, lo, 2)
    order = F.when(F.col("series") == "publication", 1).when(F.col("series") == "removal", 2).otherwise(3)
    return per_series.select("series", "min_price", "max_price", spread.alias("spread_pct")).orderBy(order)


def calendar_month_series(tables: ListingTables) -> DataFrame:
    """Publications and removals per calendar month, any removal year counting."""
    events = _events(lifecycle_rows(tables), removal_in_period=False)
    return (
        events.groupBy(E.month_start("event_date").alias("month_start"))
        .agg(
            F.count_if(F.col("kind") == "pub").cast("long").alias("publish_count"),
            F.count_if(F.col("kind") == "rem").cast("long").alias("removal_count"),
        )
        .orderBy("month_start")
    )


def month_grid(spark, first_month, last_month) -> DataFrame:
    """One row per calendar month from ``first_month`` to ``last_month`` inclusive."""
    first = E.as_date(first_month).replace(day=1)
    last = E.as_date(last_month).replace(day=1)
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start")
    )


def _add_months(date: _dt.date, months: int) -> _dt.date:
    total = date.year * 12 + (date.month - 1) + months
    return _dt.date(total // 12, total % 12 + 1, 1)


def rolling_12_month_publications(
    tables: ListingTables, first_month="2015-12", last_month="2018-12"
) -> DataFrame:
    """Trailing twelve-month totals of publications and removals per calendar month."""
    first = E.as_date(first_month).replace(day=1)
    last = E.as_date(last_month).replace(day=1)
    spark = tables.flats.sparkSession
    grid = month_grid(spark, _add_months(first, -23), last)
    monthly = calendar_month_series(tables)
    filled = grid.join(monthly, "month_start", "left").select(
        "month_start",
        F.coalesce("publish_count", F.lit(0)).alias("publish_count"),
        F.coalesce("removal_count", F.lit(0)).alias("removal_count"),
    )
    trailing = Window.orderBy("month_start").rowsBetween(-11, 0)
    rolled = filled.select(
        "month_start",
        F.sum("publish_count").over(trailing).cast("long").alias("publish_12m"),
        F.sum("removal_count").over(trailing).cast("long").alias("removal_12m"),
    )
    earlier = F.lag("publish_12m", 12).over(Window.orderBy("month_start"))
    change = E.round_ratio((F.col("publish_12m") - earlier) * 100, earlier, 2)
    return (
        rolled.select("month_start", "publish_12m", "removal_12m", change.alias("publish_12m_change_pct"))
        .where((F.col("month_start") >= F.lit(first)) & (F.col("month_start") <= F.lit(last)))
        .orderBy("month_start")
    )


def seasonality_by_year(tables: ListingTables, period=DEFAULT_PERIOD) -> DataFrame:
    """Publications and removals per month within each year, with shares of the year."""
    events = _events(lifecycle_rows(tables), period=period)
    counts = events.groupBy(
        F.year("event_date").cast("long").alias("year"), F.month("event_date").cast("long").alias("month_num")
    ).agg(
        F.count_if(F.col("kind") == "pub").cast("long").alias("publish_count"),
        F.count_if(F.col("kind") == "rem").cast("long").alias("removal_count"),
    )
    year = Window.partitionBy("year")
    return counts.select(
        "year",
        "month_num",
        "publish_count",
        "removal_count",
        E.percent("publish_count", F.sum("publish_count").over(year)).alias("publish_share_pct"),
        E.percent("removal_count", F.sum("removal_count").over(year)).alias("removal_share_pct"),
    ).orderBy("year", "month_num")
