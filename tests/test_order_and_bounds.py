"""Row order where it is part of the result, rank bounds of the approximate
quantiles, and the dashboard housing-class filter."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from listing_analytics import jobs
from listing_analytics.functions import expressions as E
from listing_analytics.plans import profiling, quantiles, seasonality
from listing_analytics.plans.reference_sql import statement
from listing_analytics.sources.tables import load_tables
from tests.conftest import location


def test_city_directory_order(spark, duck):
    got = [tuple(r) for r in jobs.city_directory(spark, location("sf0.01")).collect()]
    expected = duck.execute(statement("city_directory")).fetchall()
    assert got == [tuple(r) for r in expected]


def test_activity_segments_order(spark):
    rows = jobs.activity_segments(spark, location("sf0.01")).collect()
    keys = [(r.region.encode("utf-8"), E.ACTIVITY_BANDS.index(r.activity_category)) for r in rows]
    assert keys == sorted(keys)


def test_seasonality_order(spark):
    report = jobs.monthly_seasonality(spark, location("sf0.01"))
    assert report.columns == seasonality.SEASONALITY_COLUMNS
    months = [r.month_num for r in report.collect()]
    assert months == sorted(months)


def test_overview_and_room_class_columns(spark):
    assert jobs.listing_overview(spark, location("sf0.01")).columns == profiling.OVERVIEW_COLUMNS
    classes = {r.room_class for r in jobs.market_summary_by_room_class(spark, location("sf0.01")).collect()}
    assert classes <= set(E.ROOM_CLASSES)


def _within_rank_bound(values, q, value):
    n = len(values)
    m = math.ceil(0.01 * n)
    target = math.ceil(q * n)
    low = values[max(1, target - m) - 1]
    high = values[min(n, target + m) - 1]
    return low <= value <= high


def test_approx_unit_price_deciles_within_one_percent_of_rank(spark):
    tables = load_tables(spark, location("sf0.01"))
    exact = {}
    for r in quantiles.regional_unit_prices(tables).select("region", "price_per_sqm").collect():
        exact.setdefault(r.region, []).append(r.price_per_sqm)
    for values in exact.values():
        values.sort()
    rows = jobs.approx_unit_price_quantiles(spark, location("sf0.01")).collect()
    assert len(rows) == 9 * len(exact)
    for r in rows:
        assert _within_rank_bound(exact[r.region], r.q, r.value), (r.region, r.q, r.value)


def test_approx_median_days_within_one_percent_of_rank(spark):
    tables = load_tables(spark, location("sf0.01"))
    flats = tables.flats.join(tables.city, "city_id").join(tables.settlement_type, "type_id")
    rows = (
        tables.listings.where(F.col("days_exposition").isNotNull())
        .join(flats, "id")
        .select(E.region("city").alias("region"), "type", "days_exposition")
        .collect()
    )
    exact = {}
    for r in rows:
        exact.setdefault((r.region, r.type), []).append(r.days_exposition)
    for values in exact.values():
        values.sort()
    for r in jobs.approx_median_days_by_region(spark, location("sf0.01")).collect():
        values = exact[(r.region, r.type)]
        assert r.listing_count == len(values)
        assert _within_rank_bound(values, 0.5, r.approx_median_days)


def test_housing_filter_keeps_only_chosen_classes(spark):
    chosen = ["1", "2"]
    filtered = jobs.dashboard_housing_type_filter(spark, location("sf0.01"), room_classes=chosen).collect()
    assert {r.room_class for r in filtered} == set(chosen)
    by_class = {r.room_class: r.listing_count for r in jobs.market_summary_by_room_class(spark, location("sf0.01")).collect()}
    totals = {}
    for r in filtered:
        totals[r.room_class] = totals.get(r.room_class, 0) + r.listing_count
    assert totals == {c: by_class[c] for c in chosen}
    month_shares = {}
    for r in filtered:
        month_shares[r.publish_month] = month_shares.get(r.publish_month, 0) + r.month_share_pct
    assert all(abs(v - 100) < 0.05 for v in month_shares.values())


def test_market_slice_filters(spark):
    rows = jobs.market_slice(
        spark, location("sf0.01"), date_from="2017-01-01", date_to="2017-12-31", room_classes=["studio"], cities=[E.CORE_CITY]
    ).collect()
    assert rows
    assert all(r.room_class == "studio" and r.city == E.CORE_CITY for r in rows)
    assert all(str(r.first_day_exposition).startswith("2017") for r in rows)
