"""Time-on-market reports over clean town listings of 2015-2018.

The listings: distinct listing ids whose flat passes the outlier rules, has a
settlement found in ``city`` and a kind named exactly 'город', published in
2015-2018.  Each listing gets a region (the core city by exact name, else the
province) and a time-on-market band.  The reports aggregate first and only
then apply windows (shares, ranks), so every window runs over a handful of
aggregated rows; medians use the distributed exact percentile operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.operators.listings import DEFAULT_PERIOD, clean_listing_rows, join_flats
from listing_analytics.operators.outliers import kept_condition, with_limits
from listing_analytics.operators.percentiles import Percentile, aggregate_with_percentiles, exact_percentiles, median
from listing_analytics.sources.tables import ListingTables

SEGMENT_COLUMNS = [
    "listing_count",
    "region_share_pct",
    "avg_price_per_sqm",
    "avg_area",
    "median_rooms",
    "median_balconies",
    "avg_ceiling_height",
    "studio_pct",
    "first_floor_pct",
    "last_floor_pct",
]


def activity_rows(
    tables: ListingTables, period=DEFAULT_PERIOD, kind: str | None = E.TOWN_KIND
) -> DataFrame:
    """Row-level clean listings with region, band, unit price and floor flags.

    Carries ``days_exposition``, ``first_day_exposition`` and ``type`` too, for
    the reports that need them; unused columns are pruned by Catalyst.
    """
    rows = clean_listing_rows(tables, period=period, kind=kind)
    return rows.select(
        "id",
        E.region("city").alias("region"),
        E.activity_category("days_exposition").alias("activity_category"),
        "last_price",
        "total_area",
        "rooms",
        "balcony",
        "ceiling_height",
        "floor",
        "floors_total",
        E.price_per_sqm().alias("price_per_sqm"),
        E.is_studio().alias("is_studio"),
        E.is_first_floor().alias("is_first_floor"),
        E.is_last_floor().alias("is_last_floor"),
        "days_exposition",
        "first_day_exposition",
        "type",
        "city",
        "city_id",
    )


def prepared_listings(tables: ListingTables) -> DataFrame:
    """The row-level listings that the activity report aggregates, one row per id."""
    return activity_rows(tables).select(
        "id",
        "region",
        "activity_category",
        "last_price",
        "total_area",
        "rooms",
        "balcony",
        "ceiling_height",
        "floor",
        "floors_total",
        "price_per_sqm",
        "is_studio",
        "is_first_floor",
        "is_last_floor",
    )


def segment_measures(rows: DataFrame, keys: list[str], share_keys: list[str]) -> DataFrame:
    """The ten activity measures per group of ``keys``; shares within ``share_keys``."""
    joined = aggregate_with_percentiles(
        rows,
        keys,
        [
            F.count(F.lit(1)).alias("listing_count"),
            E.exact_mean("price_per_sqm").alias("_price"),
            E.exact_mean("total_area").alias("_area"),
            E.exact_mean("ceiling_height").alias("_ceiling"),
            F.sum("is_studio").alias("_studio"),
            F.sum("is_first_floor").alias("_first"),
            F.sum("is_last_floor").alias("_last"),
        ],
        {"median_rooms": median("rooms"), "median_balconies": median("balcony")},
    )
    share_total = F.sum("listing_count").over(Window.partitionBy(*share_keys))
    n = F.col("listing_count")
    return joined.select(
        *keys,
        n.alias("listing_count"),
        E.percent(n, share_total).alias("region_share_pct"),
        E.round_half_up("_price", 0).alias("avg_price_per_sqm"),
        E.round_half_up("_area", 1).alias("avg_area"),
        F.col("median_rooms"),
        F.col("median_balconies"),
        E.round_half_up("_ceiling", 2).alias("avg_ceiling_height"),
        E.percent("_studio", n).alias("studio_pct"),
        E.percent("_first", n).alias("first_floor_pct"),
        E.percent("_last", n).alias("last_floor_pct"),
    )


def activity_segments(tables: ListingTables) -> DataFrame:
    """Region by time-on-market band: count, share, prices, sizes and floor shares."""
    keys = ["region", "activity_category"]
    report = segment_measures(activity_rows(tables), keys, ["region"])
    return report.orderBy("region", E.activity_order()).select(*keys, *SEGMENT_COLUMNS)


def yearly_activity_segments(tables: ListingTables) -> DataFrame:
    """The activity report per publication year; shares within the year and region."""
    rows = activity_rows(tables).withColumn(
        "publication_year", F.year("first_day_exposition").cast("long")
    )
    keys = ["publication_year", "region", "activity_category"]
    report = segment_measures(rows, keys, ["publication_year", "region"])
    return report.orderBy("publication_year", "region", E.activity_order()).select(*keys, *SEGMENT_COLUMNS)


def activity_segments_by_settlement_type(tables: ListingTables) -> DataFrame:
    """The activity report for every matched settlement kind, kinds compared exactly."""
    rows = activity_rows(tables, kind=None)
    keys = ["type", "region", "activity_category"]
    report = segment_measures(rows, keys, ["type", "region"])
    return report.orderBy("type", "region", E.activity_order()).select(*keys, *SEGMENT_COLUMNS)


def activity_feature_means(tables: ListingTables) -> DataFrame:
    """Mean rooms and balconies per region and band."""
    keys = ["region", "activity_category"]
    return (
        activity_rows(tables)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            E.round_half_up(E.exact_mean("rooms"), 2).alias("avg_rooms"),
            E.round_half_up(E.exact_mean("balcony"), 2).alias("avg_balconies"),
        )
        .orderBy("region", E.activity_order())
    )


def regional_price_ratio(segments: DataFrame) -> DataFrame:
    """Core city's rounded mean unit price over the province's, per band."""
    spb = F.max(F.when(F.col("region") == E.CORE_CITY, F.col("avg_price_per_sqm")))
    lenobl = F.max(F.when(F.col("region") == E.PROVINCE, F.col("avg_price_per_sqm")))
    per_band = segments.groupBy("activity_category").agg(
        spb.alias("spb_avg_price_per_sqm"), lenobl.alias("lenobl_avg_price_per_sqm")
    )
    ratio = E.round_ratio("spb_avg_price_per_sqm", "lenobl_avg_price_per_sqm", 3)
    return per_band.select(
        "activity_category",
        "spb_avg_price_per_sqm",
        "lenobl_avg_price_per_sqm",
        ratio.alias("price_ratio"),
    ).orderBy(E.activity_order())


def floor_position_by_band(tables: ListingTables) -> DataFrame:
    """How first, middle and last floors spread over the bands of each region."""
    keys = ["region", "activity_category", "floor_position"]
    counts = (
        activity_rows(tables)
        .withColumn("floor_position", E.floor_position())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )
    band_total = F.sum("listing_count").over(Window.partitionBy("region", "activity_category"))
    return counts.select(
        *keys, "listing_count", E.percent("listing_count", band_total).alias("band_share_pct")
    ).orderBy("region", E.activity_order(), "floor_position")


def liquidity_segments(tables: ListingTables) -> DataFrame:
    """Share removed within 30 days by room, area, floor and balcony class, ranked per region."""
    keys = ["region", "room_class", "area_class", "floor_position", "balcony_class"]
    counts = (
        activity_rows(tables)
        .select(
            "region",
            E.room_class().alias("room_class"),
            E.area_class().alias("area_class"),
            E.floor_position().alias("floor_position"),
            E.balcony_class().alias("balcony_class"),
            "activity_category",
        )
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.count_if(F.col("activity_category") == "1-30 days").alias("fast_count"),
        )
        .withColumn("fast_share_pct", E.percent("fast_count", "listing_count"))
    )
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.desc("fast_share_pct")))
    return counts.select(
        *keys, "listing_count", "fast_count", "fast_share_pct", rank.cast("long").alias("fast_rank")
    ).orderBy("region", "fast_rank", *keys[1:])


def room_class_price_stats(tables: ListingTables) -> DataFrame:
    """Unit price and days on market per region and housing class."""
    keys = ["region", "room_class"]
    rows = activity_rows(tables).withColumn("room_class", E.room_class())
    stats = aggregate_with_percentiles(
        rows,
        keys,
        [
            F.count(F.lit(1)).alias("listing_count"),
            E.exact_mean("price_per_sqm").alias("_price"),
            F.count_if(F.col("days_exposition").isNull()).alias("_active"),
        ],
        {"_median_price": median("price_per_sqm"), "median_days": median("days_exposition")},
    )
    return (
        stats.select(
            *keys,
            "listing_count",
            E.round_half_up("_price", 0).alias("avg_price_per_sqm"),
            E.round_half_up("_median_price", 0).alias("median_price_per_sqm"),
            F.col("median_days"),
            E.percent("_active", "listing_count").alias("active_pct"),
        )
        .orderBy(*keys)
    )


def unit_price_by_year(tables: ListingTables) -> DataFrame:
    """Mean and median unit price per region and year, with the change on the previous year."""
    keys = ["region", "publication_year"]
    rows = activity_rows(tables).withColumn(
        "publication_year", F.year("first_day_exposition").cast("long")
    )
    stats = aggregate_with_percentiles(
        rows,
        keys,
        [F.count(F.lit(1)).alias("listing_count"), E.exact_mean("price_per_sqm").alias("_price")],
        {"_median": median("price_per_sqm")},
    )
    yearly = stats.select(
        *keys,
        "listing_count",
        E.round_half_up("_price", 0).alias("avg_price_per_sqm"),
        E.round_half_up("_median", 0).alias("median_price_per_sqm"),
    )
    order = Window.partitionBy("region").orderBy("publication_year")
    prev_year = F.lag("publication_year").over(order)
    prev_price = F.lag("avg_price_per_sqm").over(order)
    base = F.when(prev_year == F.col("publication_year") - 1, prev_price)
    change = E.round_ratio((F.col("avg_price_per_sqm") - base) * 100, base, 2)
    return yearly.select(
        *keys,
        "listing_count",
        "avg_price_per_sqm",
        "median_price_per_sqm",
        F.when(base != 0, change).alias("yoy_change_pct"),
    ).orderBy(*keys)


def active_vs_removed_price(tables: ListingTables) -> DataFrame:
    """Mean unit price of still-active against removed listings, per region."""
    active = F.col("days_exposition").isNull()
    per_region = activity_rows(tables).groupBy("region").agg(
        F.count_if(active).alias("active_count"),
        F.count_if(~active).alias("removed_count"),
        E.round_half_up(E.exact_mean(F.when(active, F.col("price_per_sqm"))), 0).alias(
            "active_avg_price_per_sqm"
        ),
        E.round_half_up(E.exact_mean(F.when(~active, F.col("price_per_sqm"))), 0).alias(
            "removed_avg_price_per_sqm"
        ),
    )
    a, r = F.col("active_avg_price_per_sqm"), F.col("removed_avg_price_per_sqm")
    return per_region.select(
        "region",
        "active_count",
        "removed_count",
        "active_avg_price_per_sqm",
        "removed_avg_price_per_sqm",
        E.round_ratio((a - r) * 100, r, 2).alias("active_premium_pct"),
    ).orderBy("region")


def unit_price_by_settlement(tables: ListingTables) -> DataFrame:
    """Mean and median unit price per settlement name, clean listings of 2015-2018 of any kind."""
    rows = clean_listing_rows(tables, kind=None, require_kind=False).withColumn(
        "price_per_sqm", E.price_per_sqm()
    )
    stats = aggregate_with_percentiles(
        rows,
        ["city"],
        [
            F.count(F.lit(1)).alias("listing_count"),
            E.exact_mean("price_per_sqm").alias("_price"),
            E.exact_mean("total_area").alias("_area"),
        ],
        {"_median": median("price_per_sqm")},
    )
    return stats.select(
        "city",
        "listing_count",
        E.round_half_up("_price", 0).alias("avg_price_per_sqm"),
        E.round_half_up("_median", 0).alias("median_price_per_sqm"),
        E.round_half_up("_area", 1).alias("avg_area"),
    )


ACCOUNTING_STAGES = [
    "all listings",
    "with flat",
    "with settlement",
    "with kind",
    "town",
    "period",
    "without outliers",
]


def activity_report_row_accounting(tables: ListingTables, period=DEFAULT_PERIOD) -> DataFrame:
    """How many listings survive each successive condition of the activity report."""
    flats = (
        with_limits(tables.flats)
        .select("id", "city_id", "type_id", kept_condition().alias("kept"))
        .join(tables.city.select("city_id", F.lit(True).alias("_has_city")), "city_id", "left")
        .join(
            tables.settlement_type.select("type_id", "type", F.lit(True).alias("_has_kind")),
            "type_id",
            "left",
        )
        .select("id", F.lit(True).alias("_has_flat"), "_has_city", "_has_kind", "type", "kept")
    )
    rows = join_flats(_all_listings(tables), flats, "left")
    conditions = [
        F.lit(True),
        F.coalesce(F.col("_has_flat"), F.lit(False)),
        F.coalesce(F.col("_has_city"), F.lit(False)),
        F.coalesce(F.col("_has_kind"), F.lit(False)),
        F.coalesce(F.col("type") == F.lit(E.TOWN_KIND), F.lit(False)),
        E.year_range_filter("first_day_exposition", *period),
        F.coalesce(F.col("kept"), F.lit(False)),
    ]
    cumulative = []
    so_far = None
    for condition in conditions:
        so_far = condition if so_far is None else so_far & condition
        cumulative.append(F.count_if(so_far))
    counts = rows.agg(*[c.alias(f"_s{i}") for i, c in enumerate(cumulative, start=1)])
    stages = F.array(
        *[
            F.struct(
                F.lit(i).cast("long").alias("stage_num"),
                F.lit(name).alias("stage"),
                F.col(f"_s{i}").cast("long").alias("listing_count"),
            )
            for i, name in enumerate(ACCOUNTING_STAGES, start=1)
        ]
    )
    per_stage = counts.select(F.inline(stages))
    previous = F.lag("listing_count").over(Window.orderBy("stage_num"))
    return per_stage.select(
        "stage_num",
        "stage",
        "listing_count",
        F.coalesce(previous - F.col("listing_count"), F.lit(0)).cast("long").alias("dropped"),
    )


def _all_listings(tables: ListingTables) -> DataFrame:
    """All distinct listings (the starting point of the row accounting)."""
    return tables.listings.select("id", "first_day_exposition")


# Unit-price band edges: the exact discrete 20th, 40th, 60th and 80th percentiles within the region.
PRICE_BAND_EDGES = {"_q20": 0.2, "_q40": 0.4, "_q60": 0.6, "_q80": 0.8}


def days_on_market_by_price_band(tables: ListingTables) -> DataFrame:
    """Time on the market by unit-price band: do dearer flats sell slower?

    Clean town listings of 2015-2018 with a defined unit price are split, per
    region, into five bands at the region's exact discrete 20/40/60/80th
    unit-price percentiles (band 1 is the cheapest; a value equal to an edge
    falls in the lower band).  Per region and band: listings, the band's
    lowest and highest unit price, the continuous median of days on the
    market of removed listings, and the shares removed within 30 days and
    still active.  The edges form one row per region (two rows), broadcast
    to the listings.
    """
    rows = activity_rows(tables).where(F.col("price_per_sqm").isNotNull())
    edges = exact_percentiles(
        rows, {name: Percentile("price_per_sqm", p, "disc") for name, p in PRICE_BAND_EDGES.items()}, by=["region"]
    )
    price = F.col("price_per_sqm")
    band = (
        F.when(price <= F.col("_q20"), 1)
        .when(price <= F.col("_q40"), 2)
        .when(price <= F.col("_q60"), 3)
        .when(price <= F.col("_q80"), 4)
        .otherwise(5)
    )
    banded = rows.join(F.broadcast(edges), "region").withColumn("price_band", band.cast("long"))
    n = F.col("listing_count")
    stats = aggregate_with_percentiles(
        banded,
        ["region", "price_band"],
        [
            F.count(F.lit(1)).alias("listing_count"),
            E.round_half_up(F.min("price_per_sqm"), 0).alias("min_price_per_sqm"),
            E.round_half_up(F.max("price_per_sqm"), 0).alias("max_price_per_sqm"),
            F.count_if(F.col("activity_category") == "1-30 days").alias("_fast"),
            F.count_if(F.col("days_exposition").isNull()).alias("_active"),
        ],
        {"median_days": median("days_exposition")},
    )
    return stats.select(
        "region",
        "price_band",
        "listing_count",
        "min_price_per_sqm",
        "max_price_per_sqm",
        "median_days",
        E.percent("_fast", n).alias("fast_pct"),
        E.percent("_active", n).alias("active_pct"),
    ).orderBy("region", "price_band")


# Unit-price deciles of unit_price_deciles_by_band: output column and probability.
UNIT_PRICE_DECILES = {f"p{10 * k}": k / 10 for k in range(1, 10)}


def unit_price_deciles_by_band(tables: ListingTables) -> DataFrame:
    """Exact unit-price deciles per region and time-on-market band.

    The activity report gives each band's mean unit price; the deciles show
    how the whole price distribution shifts between fast and slow sales.
    Over clean town listings of 2015-2018 with a defined unit price: per
    region and band, the listing count and the exact discrete 10th to 90th
    unit-price percentiles (the ``ceil(p*n)``-th smallest value), rounded to
    whole roubles.
    """
    rows = activity_rows(tables).where(F.col("price_per_sqm").isNotNull())
    specs = {name: Percentile("price_per_sqm", p, "disc") for name, p in UNIT_PRICE_DECILES.items()}
    stats = aggregate_with_percentiles(
        rows, ["region", "activity_category"], [F.count(F.lit(1)).alias("listing_count")], specs
    )
    return stats.orderBy("region", E.activity_order()).select(
        "region",
        "activity_category",
        "listing_count",
        *[E.round_half_up(name, 0).alias(name) for name in UNIT_PRICE_DECILES],
    )
