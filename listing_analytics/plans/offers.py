"""Reports that set single listings against others: of the same flat, or of similar flats."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.operators.listings import join_flats
from listing_analytics.operators.percentiles import aggregate_with_percentiles, median
from listing_analytics.plans.inventory import DEFAULT_EXTRACT_END
from listing_analytics.sources.tables import ListingTables

# What tells one flat from another, as listings carry no flat number.
FLAT_FEATURES = ["city_id", "total_area", "rooms", "floor", "floors_total"]


def all_present(columns: list[str]) -> Column:
    """Whether none of the columns is NULL."""
    return F.forall(F.array(*[F.col(c).isNotNull() for c in columns]), lambda present: present)


def relisting_periods(tables: ListingTables, gap_days: float = 30) -> DataFrame:
    """Periods on offer per flat: listings of one flat that overlap or follow within ``gap_days`` days.

    Flats are equal in settlement, area, rooms, floor and floors of the building;
    listings that lack one of them are left out.  A listing lasts from its
    publication date for ``days_exposition`` days (negative ones count as 0), an
    active one without end.  Later listings of the same day always continue the
    period, so the listings of a flat are first summed up per day: what is then
    sorted per flat grows with the calendar, not with the number of listings.
    """
    if gap_days < 0:
        raise ValueError(f"gap_days must not be negative, not {gap_days}")
    flats = tables.flats.where(all_present(FLAT_FEATURES)).select("id", *FLAT_FEATURES)
    start = F.unix_date("first_day_exposition")
    lasting = F.when(F.col("days_exposition") < 0, 0.0).otherwise(F.col("days_exposition"))
    end = F.coalesce(start + lasting, F.lit(float("inf")))
    days = (
        join_flats(tables.listings, flats)
        .groupBy(*FLAT_FEATURES, start.alias("start"))
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.max(end).alias("end"),
            F.min("id").alias("first_id"),
            F.min_by("last_price", "id").alias("first_price"),
            F.max("id").alias("last_id"),
            F.max_by("last_price", "id").alias("last_price"),
        )
    )
    by_day = Window.partitionBy(*FLAT_FEATURES).orderBy("start")
    latest_end = F.max("end").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") - latest_end > gap_days, F.lit(True))
    periods = (
        days.withColumn("opens", opens.cast("int"))
        .withColumn("period", F.sum("opens").over(by_day))
        .groupBy(*FLAT_FEATURES, "period")
        .agg(
            F.min_by("first_id", "start").alias("first_id"),
            F.max_by("last_id", "start").alias("last_id"),
            F.sum("listings").alias("listing_count"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min_by("first_price", "start").alias("first_price"),
            F.max_by("last_price", "start").alias("last_price"),
        )
    )
    days_on_offer = F.when(F.col("end") < float("inf"), F.col("end") - F.col("start"))
    return periods.select(
        "first_id",
        "last_id",
        "listing_count",
        F.date_from_unix_date("start").alias("first_published"),
        days_on_offer.alias("days_on_offer"),
        ((F.try_divide("last_price", "first_price") - 1) * 100).alias("price_change_pct"),
    )


def active_listing_price_check(tables: ListingTables, since="2017-01-01") -> DataFrame:
    """Every active listing's unit price against the median of comparable removed listings.

    Comparable are removed listings published since the day ``since`` with the same
    settlement key, number of rooms and ten-metre area class.  Listings without a
    positive price and area, a settlement key and a room count are left out;
    active ones without comparables stay, with a count of 0.
    """
    group = ["city_id", "rooms", "area_class"]
    flats = tables.flats.where((F.col("total_area") > 0) & all_present(["city_id", "rooms"]))
    flats = flats.select("id", "city_id", "rooms", "total_area", F.floor(F.col("total_area") / 10).alias("area_class"))

    def priced(listings):
        rows = listings.where(F.col("last_price") > 0).dropDuplicates(["id"]).join(flats, "id")
        return rows.select("id", *group, E.price_per_sqm().alias("price_per_sqm"))

    removed = F.col("days_exposition").isNotNull()
    recent = removed & (F.col("first_day_exposition") >= F.lit(E.as_date(since)))
    comparables = aggregate_with_percentiles(
        priced(tables.advertisement.where(recent)),
        group,
        [F.count(F.lit(1)).alias("comparable_count")],
        {"comparable_median": median("price_per_sqm")},
    )
    return priced(tables.advertisement.where(~removed)).join(comparables, group, "left").select(
        "id",
        "price_per_sqm",
        F.coalesce("comparable_count", F.lit(0)).alias("comparable_count"),
        "comparable_median",
        ((F.col("price_per_sqm") / F.col("comparable_median") - 1) * 100).alias("premium_pct"),
    )


def active_listing_outlook(tables: ListingTables, extract_end=DEFAULT_EXTRACT_END, horizon: float = 90) -> DataFrame:
    """For every active listing, the chance of removal within ``horizon`` days and the median days left.

    Judged by the Kaplan-Meier survival of all listings of the region and room class, active
    ones counted as waiting since their publication.  Listings need a settlement found in
    ``city`` and a publication up to ``extract_end``.  The median is NULL where survival never
    halves.  Each group's curve has one point per distinct duration and is read in one task.
    """
    end, group = F.lit(E.as_date(extract_end)), ["region", "room_class"]
    flats = tables.flats.join(tables.city, "city_id").select("id", E.region("city").alias("region"), E.room_class().alias("room_class"))
    listings = tables.advertisement.where(F.col("first_day_exposition") <= end).dropDuplicates(["id"]).join(flats, "id")
    age = F.date_diff(end, "first_day_exposition")
    active = F.col("days_exposition").isNull()
    times = listings.select(*group, active.alias("active"), F.coalesce("days_exposition", age.cast("double")).alias("time")).where("time >= 0")
    times = times.groupBy(*group, "time").agg(F.count_if("active").alias("waiting"), F.count_if(~F.col("active")).alias("removed"))

    def outlook(curve: pd.DataFrame) -> pd.DataFrame:
        curve = curve.sort_values("time", ignore_index=True)
        at_risk = (curve["waiting"] + curve["removed"])[::-1].cumsum()[::-1]
        steps = curve["time"][curve["removed"] > 0].to_numpy()
        survival = np.r_[1.0, np.cumprod((1 - curve["removed"] / at_risk)[curve["removed"] > 0])]
        ages = curve["time"][curve["waiting"] > 0].to_numpy()
        now = survival[np.searchsorted(steps, ages, "right")]
        then = survival[np.searchsorted(steps, ages + horizon, "right")]
        halved = np.searchsorted(-survival, -now / 2 * (1 + 1e-9))  # the first step with at most half of it
        left = np.where(halved <= len(steps), np.r_[0.0, steps, np.nan][np.minimum(halved, len(steps) + 1)] - ages, np.nan)
        found = pd.DataFrame({"age_days": ages.astype(int), "removal_pct": (1 - then / now) * 100, "median_days_left": left})
        found["median_days_left"] = found["median_days_left"].astype(object).where(found["median_days_left"].notna(), None)
        return found.assign(region=curve["region"].iloc[0], room_class=curve["room_class"].iloc[0])

    schema = "age_days long, removal_pct double, median_days_left double, region string, room_class string"
    outlooks = times.groupBy(*group).applyInPandas(outlook, schema)
    waiting = listings.where(active).select("id", *group, age.cast("long").alias("age_days"))
    return waiting.join(outlooks, [*group, "age_days"]).select("id", *group, "age_days", "removal_pct", "median_days_left")
