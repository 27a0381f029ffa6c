"""Market dynamics over all listings: stock on the market, absorption, cohorts,
survival, duration histograms and ages.

These reports use every distinct listing, without cleaning.  Stock per month
is a running sum of monthly arrivals and exits: the listings are aggregated
per month in a distributed pass and only the monthly totals are summed in
order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.plans.seasonality import _add_months, month_grid
from listing_analytics.sources.tables import ListingTables, distinct_listings

DEFAULT_EXTRACT_END = "2019-12-31"

# Age bands of still-active listings: label, lowest and highest age in days (inclusive).
AGE_BANDS = [("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181-365", 181, 365)]


def _monthly_flows(tables: ListingTables) -> DataFrame:
    """Per calendar month: arrivals, exits from the stock, and removals dated in it.

    A listing arrives in its publication month.  It leaves the stock in its
    removal month, or at once when its removal precedes its publication (a
    negative duration).  ``removed`` counts removal times inside the month.
    """
    listings = tables.listings.select(
        "first_day_exposition", "days_exposition", E.removal_date().alias("removal_date")
    )
    negative = F.col("days_exposition") < 0
    exit_date = F.when(negative, F.col("first_day_exposition")).otherwise(F.col("removal_date"))
    events = F.array(
        F.struct(F.lit("pub").alias("kind"), E.month_start("first_day_exposition").alias("month_start")),
        F.when(
            F.col("removal_date").isNotNull(),
            F.struct(F.lit("exit").alias("kind"), E.month_start(exit_date).alias("month_start")),
        ),
        F.when(
            F.col("removal_date").isNotNull(),
            F.struct(F.lit("rem").alias("kind"), E.month_start("removal_date").alias("month_start")),
        ),
    )
    exploded = listings.select(F.explode(events).alias("e")).where(F.col("e").isNotNull())
    return exploded.groupBy(F.col("e.month_start").alias("month_start")).agg(
        F.count_if(F.col("e.kind") == "pub").cast("long").alias("published"),
        F.count_if(F.col("e.kind") == "exit").cast("long").alias("exits"),
        F.count_if(F.col("e.kind") == "rem").cast("long").alias("removed"),
    )


def _stock(tables: ListingTables, first: _dt.date, last: _dt.date) -> DataFrame:
    """Months ``first``..``last`` with stock at the end of each, published and removed."""
    spark = tables.flats.sparkSession
    flows = _monthly_flows(tables)
    grid = month_grid(spark, first, last).withColumn("_in_grid", F.lit(True))
    merged = flows.join(grid, "month_start", "full")
    running = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    net = F.coalesce(F.col("published"), F.lit(0)) - F.coalesce(F.col("exits"), F.lit(0))
    return merged.select(
        "month_start",
        "_in_grid",
        F.sum(net).over(running).cast("long").alias("active_at_end"),
        F.coalesce(F.col("published"), F.lit(0)).cast("long").alias("published"),
        F.coalesce(F.col("removed"), F.lit(0)).cast("long").alias("removed"),
    ).where(F.col("_in_grid"))


def active_inventory_by_month(
    tables: ListingTables, first_month="2015-01", last_month="2018-12"
) -> DataFrame:
    """Listings on the market at the end of each month, with arrivals and removals in it."""
    first = E.as_date(first_month).replace(day=1)
    last = E.as_date(last_month).replace(day=1)
    return _stock(tables, first, last).select("month_start", "active_at_end", "published", "removed").orderBy(
        "month_start"
    )


def monthly_absorption_rate(
    tables: ListingTables, first_month="2015-01", last_month="2018-12"
) -> DataFrame:
    """Removals in a month over the stock on the market at its start."""
    first = E.as_date(first_month).replace(day=1)
    last = E.as_date(last_month).replace(day=1)
    stock = _stock(tables, _add_months(first, -1), last)
    previous = F.lag("active_at_end").over(Window.orderBy("month_start"))
    with_start = stock.select("month_start", previous.alias("stock_at_start"), "removed")
    return (
        with_start.where(F.col("month_start") >= F.lit(first))
        .select(
            "month_start",
            F.col("stock_at_start").cast("long").alias("stock_at_start"),
            "removed",
            E.percent("removed", "stock_at_start").alias("absorption_pct"),
        )
        .orderBy("month_start")
    )


def publication_cohort_removal(tables: ListingTables) -> DataFrame:
    """Per publication month: shares removed within 30, 90 and 180 days and still active."""
    days = F.col("days_exposition")
    cohorts = tables.listings.groupBy(E.month_start("first_day_exposition").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_count"),
        F.count_if(days.between(0, 30)).alias("_30"),
        F.count_if(days.between(0, 90)).alias("_90"),
        F.count_if(days.between(0, 180)).alias("_180"),
        F.count_if(days.isNull()).alias("_active"),
    )
    n = F.col("cohort_count")
    return cohorts.select(
        "cohort_month",
        "cohort_count",
        E.percent("_30", n).alias("within_30_pct"),
        E.percent("_90", n).alias("within_90_pct"),
        E.percent("_180", n).alias("within_180_pct"),
        E.percent("_active", n).alias("active_pct"),
    ).orderBy("cohort_month")


def exposure_survival_curve(tables: ListingTables, extract_end=DEFAULT_EXTRACT_END) -> DataFrame:
    """Kaplan-Meier probability of still being listed after each removal time.

    Active listings are censored at the extract end.  Listings are reduced to
    one row per distinct time (with removal and total counts) in a distributed
    aggregate; the running sums and product then run over those distinct times.
    """
    end = E.as_date(extract_end)
    listings = distinct_listings(tables.advertisement.where(F.col("first_day_exposition") <= F.lit(end)))
    removed = F.col("days_exposition").isNotNull()
    t = F.when(removed, F.col("days_exposition")).otherwise(
        F.datediff(F.lit(end), F.col("first_day_exposition")).cast("double")
    )
    per_time = (
        listings.select(t.alias("t"), removed.alias("removed"))
        .where(F.col("t") >= 0)
        .groupBy("t")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("removed").alias("removals"))
    )
    later = Window.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)
    with_risk = per_time.withColumn("at_risk", F.sum("_n").over(later).cast("long"))
    events = with_risk.where(F.col("removals") > 0)
    factor = F.lit(1.0) - F.col("removals") / F.col("at_risk")
    upto = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return events.select(
        F.col("t").alias("days"),
        "at_risk",
        F.col("removals").cast("long").alias("removals"),
        F.product(factor).over(upto).alias("survival"),
    ).orderBy("days")


def exposure_survival_by_region(tables: ListingTables, extract_end=DEFAULT_EXTRACT_END) -> DataFrame:
    """The Kaplan-Meier curve of time on the market within each region.

    Listings with a flat in a known settlement, published on or before the
    extract end; active listings are censored at the extract end.  Windows
    run per region over the distinct times only.
    """
    end = E.as_date(extract_end)
    listings = distinct_listings(tables.advertisement.where(F.col("first_day_exposition") <= F.lit(end)))
    flats = tables.flats.select("id", "city_id").join(tables.city, "city_id")
    rows = listings.join(flats, "id").withColumn("region", E.region("city"))
    removed = F.col("days_exposition").isNotNull()
    t = F.when(removed, F.col("days_exposition")).otherwise(
        F.datediff(F.lit(end), F.col("first_day_exposition")).cast("double")
    )
    per_time = (
        rows.select("region", t.alias("t"), removed.alias("removed"))
        .where(F.col("t") >= 0)
        .groupBy("region", "t")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("removed").alias("removals"))
    )
    later = Window.partitionBy("region").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)
    events = per_time.withColumn("at_risk", F.sum("_n").over(later).cast("long")).where(F.col("removals") > 0)
    factor = F.lit(1.0) - F.col("removals") / F.col("at_risk")
    upto = Window.partitionBy("region").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return events.select(
        "region",
        F.col("t").alias("days"),
        "at_risk",
        F.col("removals").cast("long").alias("removals"),
        F.product(factor).over(upto).alias("survival"),
    ).orderBy("region", "days")


def days_exposition_histogram(tables: ListingTables, width: float = 30) -> DataFrame:
    """Listings per fixed-width bin of days on the market; active listings in a NULL bin."""
    bin_start = (F.floor(F.col("days_exposition") / F.lit(float(width))) * F.lit(float(width))).cast("double")
    bins = tables.listings.groupBy(bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("listing_count"))
    total = F.sum("listing_count").over(Window.partitionBy())
    return bins.select(
        "bin_start", "listing_count", E.percent("listing_count", total).alias("share_pct")
    ).orderBy(F.asc_nulls_last("bin_start"))


def activity_band_distribution(tables: ListingTables) -> DataFrame:
    """How all distinct listings split over the time-on-market bands."""
    bands = tables.listings.groupBy(E.activity_category().alias("activity_category")).agg(
        F.count(F.lit(1)).alias("listing_count")
    )
    total = F.sum("listing_count").over(Window.partitionBy())
    return bands.select(
        "activity_category", "listing_count", E.percent("listing_count", total).alias("share_pct")
    ).orderBy(E.activity_order())


def late_publications(tables: ListingTables, extract_end=DEFAULT_EXTRACT_END) -> DataFrame:
    """Listings published after the extract end, with the days past it."""
    end = E.as_date(extract_end)
    late = tables.advertisement.where(F.col("first_day_exposition") > F.lit(end))
    return distinct_listings(late).select(
        "id",
        "first_day_exposition",
        F.datediff(F.col("first_day_exposition"), F.lit(end)).cast("long").alias("days_after"),
    )


def active_listing_age(tables: ListingTables, extract_end=DEFAULT_EXTRACT_END) -> DataFrame:
    """Age at the extract end of every still-active listing, with its age band."""
    end = E.as_date(extract_end)
    ads = tables.advertisement.where(
        F.col("days_exposition").isNull() & (F.col("first_day_exposition") <= F.lit(end))
    )
    age = F.datediff(F.lit(end), F.col("first_day_exposition")).cast("long")
    band = None
    for label, low, high in AGE_BANDS:
        term = age.between(low, high)
        band = F.when(term, F.lit(label)) if band is None else band.when(term, F.lit(label))
    band = band.otherwise(F.lit("366+"))
    return distinct_listings(ads).select("id", "first_day_exposition", age.alias("age_days"), band.alias("age_band"))
