"""Price levels of town flats over time: an index of constant mix, shifts of level, and a price model.

All take the clean town listings of 2015-2018 that have a price and an area.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.operators.checkpoints import materialize
from listing_analytics.operators.percentiles import aggregate_with_percentiles, median
from listing_analytics.plans.activity import activity_rows
from listing_analytics.sources.tables import ListingTables

RUN_SCHEMA = "region string, first_month date, last_month date, month_count bigint, price_level double, change_pct double"


def _priced_rows(tables: ListingTables) -> DataFrame:
    rows = activity_rows(tables).where("last_price > 0 AND total_area > 0")
    return rows.withColumn("month_start", E.month_start("first_day_exposition"))


def mix_adjusted_price_index(tables: ListingTables) -> DataFrame:
    """Monthly price index that a changing mix of settlements and flat sizes does not move.

    Flats are divided into strata by settlement key and room class.  A month's index
    is the sum of its strata's median unit prices over the sum of their medians of
    all months, both weighted with the strata's listings of all months, times 100.
    """
    stratum = ["city_id", "room_class"]
    rows = _priced_rows(tables).select("month_start", "city_id", E.room_class().alias("room_class"), "price_per_sqm")
    rows = materialize(rows)

    def medians(keys: list[str], count: str, price: str) -> DataFrame:
        return aggregate_with_percentiles(rows, keys, [F.count(F.lit(1)).alias(count)], {price: median("price_per_sqm")})

    base = medians(stratum, "weight", "base_price")
    monthly = medians(["month_start", *stratum], "count", "price").join(base, stratum)
    ratio = F.sum(F.col("weight") * F.col("price")) / F.sum(F.col("weight") * F.col("base_price"))
    index = monthly.groupBy("month_start").agg((ratio * 100).alias("price_index"))
    return medians(["month_start"], "listing_count", "median_price_per_sqm").join(index, "month_start").orderBy("month_start")


def price_change_points(tables: ListingTables, strength: float = 10) -> DataFrame:
    """Runs of months with a steady price level per region, and the change from run to run.

    The logarithms of the monthly median unit prices are divided into runs so that
    their squared distances from the run's mean, plus ``strength`` times the ordinary
    monthly noise for every run, are smallest.  A greater ``strength`` finds fewer shifts.
    Months without listings are skipped.  Each region's few months are divided in one task.
    """
    monthly = aggregate_with_percentiles(
        _priced_rows(tables), ["region", "month_start"], [F.count(F.lit(1)).alias("n")], {"price": median("price_per_sqm")}
    )

    def divide(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month_start")
        y, dates = np.log(months["price"].to_numpy()), months["month_start"].to_numpy()
        starts = [*steady_runs(y, strength), len(y)]
        runs, before = [], None
        for first, end in zip(starts, starts[1:]):
            level = np.exp(y[first:end].mean())
            change = None if before is None else (level / before - 1) * 100
            runs.append((months["region"].iloc[0], dates[first], dates[end - 1], end - first, level, change))
            before = level
        return pd.DataFrame(runs, columns=["region", "first_month", "last_month", "month_count", "price_level", "change_pct"])

    return monthly.select("region", "month_start", "price").groupBy("region").applyInPandas(divide, RUN_SCHEMA)


def steady_runs(y: np.ndarray, strength: float) -> list[int]:
    """Starts of the runs that divide ``y`` at the smallest total cost.

    Costs within 1e-12 count as equal; then fewer runs and earlier breaks win.
    """
    size, near = len(y), 1e-12
    noise = np.mean(np.diff(y) ** 2) / 2 if size > 1 else 0.0
    y = y - y.mean()
    sums, squares = np.r_[0.0, np.cumsum(y)], np.r_[0.0, np.cumsum(y * y)]

    def cost(first: int, ends: np.ndarray) -> np.ndarray:  # of one run from first to each of ends
        return np.maximum(squares[ends] - squares[first] - (sums[ends] - sums[first]) ** 2 / (ends - first), 0)

    # rest[k][i]: the smallest cost of y[i:] in k runs.
    rest = [np.r_[np.full(size, np.inf), 0.0]]
    for _ in range(size):
        costs = [np.min(cost(i, np.arange(i + 1, size + 1)) + rest[-1][i + 1 :]) for i in range(size)]
        rest.append(np.r_[costs, np.inf])
    totals = np.array([rest[k][0] + strength * noise * k for k in range(1, size + 1)])
    runs = int(np.flatnonzero(totals <= totals.min() + near)[0]) + 1
    starts, spare = [0], near
    while runs > 1:
        first = starts[-1]
        ends = np.arange(first + 1, size + 1)
        over = cost(first, ends) + rest[runs - 1][first + 1 :] - rest[runs][first]
        chosen = int(np.flatnonzero(over <= spare)[0])
        spare -= max(over[chosen], 0.0)
        starts.append(int(ends[chosen]))
        runs -= 1
    return starts


def unit_price_model(tables: ListingTables, test_from="2018-01-01") -> DataFrame:
    """Estimated unit prices of the listings published since the day ``test_from``.

    A linear regression of the logarithm of the unit price learns from earlier
    listings only: settlement, room class, size, ceiling height, balcony, floor and
    time.  Unknown attributes and settlements not seen before have a level of their own.
    The estimate is NULL if there is nothing to learn from.
    """
    known = lambda c: F.col(c).isNotNull().cast("double")
    value = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    size = F.log("total_area")
    numbers = {
        "size": size,
        "size_squared": size * size,
        "many_rooms": F.greatest(value("rooms") - 3, F.lit(0.0)),
        "ceiling": value("ceiling_height"),
        "ceiling_known": known("ceiling_height"),
        "balconies": value("balcony"),
        "balconies_known": known("balcony"),
        "first_floor": F.col("is_first_floor").cast("double"),
        "last_floor": F.col("is_last_floor").cast("double"),
        "height": F.log1p(F.greatest(value("floors_total"), F.lit(0.0))),
        "days": F.unix_date("first_day_exposition") / 365.25,
    }
    rows = _priced_rows(tables).select(
        "id",
        "price_per_sqm",
        (F.col("first_day_exposition") >= F.lit(E.as_date(test_from))).alias("later"),
        F.log("price_per_sqm").alias("label"),
        "city_id",
        E.room_class().alias("room_class"),
        *[number.alias(name) for name, number in numbers.items()],
    )
    rows = materialize(rows)
    earlier, later = rows.where("NOT later"), rows.where("later")
    if earlier.isEmpty():
        return later.select("id", "price_per_sqm", F.lit(None).cast("double").alias("predicted_price_per_sqm"))
    names, indexes, levels = ["city_id", "room_class"], ["city_index", "room_index"], ["city_level", "room_level"]
    stages = [
        StringIndexer(inputCols=names, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=levels),
        VectorAssembler(inputCols=[*numbers, *levels], outputCol="features"),
        LinearRegression(regParam=1e-4),
    ]
    estimated = Pipeline(stages=stages).fit(earlier).transform(later)
    return estimated.select("id", "price_per_sqm", F.exp("prediction").alias("predicted_price_per_sqm"))
