"""Hand-worked edge cases of the reports, on small tables built by the tests.

Every table carries padding flats that keep the outlier limits far from the
flats under test: 195 ordinary village flats and 5 extreme ones (which fail
every rule), so area, room and balcony limits are 900, 9 and 9.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.operators.outliers import FLAG_COLUMNS, outlier_limits
from listing_analytics.plans import activity, inventory, profiling, seasonality
from tests.helpers import build_tables, day, flat, listing


def padding(start=10_000):
    ordinary = [flat(start + i, city_id="VSV", type_id="V", total_area=50.0, rooms=1, balcony=1.0) for i in range(195)]
    extreme = [
        flat(start + 195 + i, city_id="VSV", type_id="V", total_area=900.0, rooms=9, balcony=9.0) for i in range(5)
    ]
    return ordinary + extreme


def town_flat(id, **kw):
    kw.setdefault("city_id", "SPB")
    kw.setdefault("type_id", "T")
    return flat(id, **kw)


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_flag_columns(spark):
    tables = build_tables(spark, [], padding())
    assert profiling.outlier_flags(tables).columns == ["id", *FLAG_COLUMNS, "kept"]


def test_padding_limits(spark):
    tables = build_tables(spark, [], padding())
    limits = outlier_limits(tables.flats).collect()[0]
    assert (limits.total_area_limit, limits.rooms_limit, limits.balcony_limit) == (900.0, 9.0, 9.0)
    assert limits.ceiling_height_limit_h is None and limits.ceiling_height_limit_l is None


def test_band_edges_and_gaps(spark):
    days = [1, 30, 31, 90, 91, 180, 181, None, -1, 0, 30.5, 90.5]
    flats = [town_flat(i) for i in range(len(days))] + padding()
    listings = [listing(i, "2016-03-01", d) for i, d in enumerate(days)]
    prepared = rows_by(activity.prepared_listings(build_tables(spark, listings, flats)), "id")
    expected = [
        "1-30 days", "1-30 days", "31-90 days", "31-90 days", "91-180 days", "91-180 days",
        "181+ days", "non category", "181+ days", "181+ days", "181+ days", "181+ days",
    ]
    assert [prepared[i].activity_category for i in range(len(days))] == expected


def test_floor_flags(spark):
    flats = [flat(1, floor=1, floors_total=1), flat(2, floor=None, floors_total=None), flat(3, rooms=0, floor=5, floors_total=4)]
    flags = rows_by(profiling.flat_position_flags(build_tables(spark, [], flats)), "id")
    assert (flags[1].is_first_floor, flags[1].is_last_floor) == (1, 1)
    assert (flags[2].is_first_floor, flags[2].is_last_floor, flags[2].is_studio) == (0, 0, 0)
    assert (flags[3].is_studio, flags[3].is_last_floor) == (1, 0)


def test_mean_of_ratios_and_zero_area(spark):
    flats = [town_flat(1, total_area=10.0), town_flat(2, total_area=50.0), town_flat(3, total_area=0.0)] + padding()
    listings = [listing(i, "2016-03-01", 10.0, 100.0) for i in (1, 2, 3)]
    report = activity.activity_segments(build_tables(spark, listings, flats)).collect()
    assert len(report) == 1
    row = report[0]
    assert (row.region, row.activity_category, row.listing_count) == (E.CORE_CITY, "1-30 days", 3)
    assert row.avg_price_per_sqm == 6.0
    assert row.region_share_pct == 100.0


def test_rounding_half_away_from_zero(spark):
    values = spark.createDataFrame([(2.7149,), (1.005,), (-1.005,), (2.675,)], "x double")
    got = [r[0] for r in values.select(E.round_half_up("x", 2)).collect()]
    assert got == [2.71, 1.01, -1.01, 2.68]
    ratio = spark.range(1).select(
        E.percent(F.lit(23), F.lit(160)).alias("a"),
        E.round_ratio(F.lit(-1), F.lit(8), 2).alias("b"),
        E.percent(F.lit(1), F.lit(0)).alias("c"),
    ).collect()[0]
    assert (ratio.a, ratio.b, ratio.c) == (14.38, -0.13, None)


def test_overview_exact_closed_percentage_and_repeats(spark):
    flats = [flat(i) for i in range(160)]
    listings = [listing(i, "2016-01-01", None if i < 23 else 5.0) for i in range(160)]
    listings += [listing(0, "2016-01-01", None)] * 3 + [listing(999, "2015-01-01", None)]
    overview = profiling.listing_overview(build_tables(spark, listings, flats)).collect()[0]
    assert (overview.total_count, overview.null_count, overview.desc_percent) == (160, 23, 85.62)
    assert overview.min_date == day("2016-01-01")


def test_overview_of_empty_input_is_one_row(spark):
    overview = profiling.listing_overview(build_tables(spark, [], [])).collect()
    assert len(overview) == 1
    assert (overview[0].total_count, overview[0].null_count, overview[0].desc_percent) == (0, 0, None)


def test_removal_dates_and_period(spark):
    flats = [town_flat(i) for i in range(4)] + padding()
    listings = [
        listing(0, "2018-12-31", 0.5),
        listing(1, "2018-12-31", 1.0),
        listing(2, "2018-12-31", None),
        listing(3, "2014-12-31", 5.0),
    ]
    tables = build_tables(spark, listings, flats)
    pubs = rows_by(seasonality.publication_month_stats(tables), "month_num")
    removals = rows_by(seasonality.removal_month_stats(tables), "month_num")
    assert {m: r.publish_count for m, r in pubs.items()} == {12: 3}
    assert {m: r.removal_count for m, r in removals.items()} == {12: 1}
    lifecycle = rows_by(seasonality.listing_lifecycle(tables), "id")
    assert str(lifecycle[0].removal_time) == "2018-12-31 12:00:00"
    assert lifecycle[2].removal_time is None and lifecycle[2].removal_month is None


def test_sparse_months(spark):
    flats = [town_flat(i) for i in range(3)] + padding()
    listings = [listing(0, "2016-01-10", 25.0), listing(1, "2016-01-20", 45.0), listing(2, "2016-02-05", 30.0)]
    report = rows_by(seasonality.monthly_seasonality(build_tables(spark, listings, flats)), "month_num")
    assert sorted(report) == [1, 2]
    jan, feb = report[1], report[2]
    assert (jan.publish_count, jan.removal_count, jan.removal_share_pct, jan.removal_rank) == (2, None, None, 1)
    assert (feb.publish_count, feb.removal_count, feb.removal_share_pct, feb.removal_rank) == (1, 1, 100.0, 2)
    assert (jan.month_name, feb.month_name) == ("Январь", "Февраль")


def test_rank_ties(spark):
    flats = [town_flat(i) for i in range(11)] + padding()
    months = ["2016-03-02"] * 5 + ["2016-04-02"] * 5 + ["2016-05-02"]
    listings = [listing(i, m, None) for i, m in enumerate(months)]
    report = rows_by(seasonality.monthly_seasonality(build_tables(spark, listings, flats)), "month_num")
    assert [report[m].publish_rank for m in (3, 4, 5)] == [1, 1, 3]


def test_unmatched_city_and_listing_without_flat(spark):
    flats = [town_flat(1, city_id="NOPE"), town_flat(2)] + padding()
    listings = [listing(1, "2016-03-01", 10.0), listing(2, "2016-03-01", 10.0), listing(3, "2016-03-01", 10.0)]
    tables = build_tables(spark, listings, flats)
    assert sum(r.listing_count for r in activity.activity_segments(tables).collect()) == 1
    assert sum(r.publish_count for r in seasonality.monthly_seasonality(tables).collect()) == 2
    assert profiling.listing_overview(tables).collect()[0].total_count == 2
    stats = profiling.exposure_stats(build_tables(spark, [listing(7, "2016-01-01", 4.0)], [])).collect()[0]
    assert (stats.max_days_exposition, stats.median_days_exposition) == (4.0, 4.0)


def test_empty_metric_keeps_its_row(spark):
    flats = [flat(i, balcony=None) for i in range(10)]
    profile = rows_by(profiling.numeric_profile(build_tables(spark, [], flats)), "metric")
    assert list(profile) == ["total_area", "rooms", "balcony", "ceiling_height", "floor"]
    balcony = profile["balcony"]
    assert (balcony.min_value, balcony.max_value, balcony.avg_value, balcony.median, balcony.p99) == (None,) * 5


def test_strict_limit_constant_column_and_null_rules(spark):
    flats = [flat(i, total_area=float(i), rooms=None, balcony=None) for i in range(1, 101)]
    kept = profiling.flats_without_outliers(build_tables(spark, [], flats)).count()
    assert kept == 98
    constant = [flat(i, rooms=2) for i in range(50)]
    assert profiling.flats_without_outliers(build_tables(spark, [], constant)).count() == 0
    mixed = [flat(i, total_area=float(i), rooms=i % 3, balcony=None) for i in range(1, 201)]
    mixed += [flat(500, total_area=None, rooms=1, balcony=None), flat(501, total_area=10.0, rooms=None, balcony=None)]
    kept_ids = {r.id for r in profiling.flats_without_outliers(build_tables(spark, [], mixed)).collect()}
    assert 500 not in kept_ids and 501 in kept_ids


def test_active_inventory_counts(spark):
    listings = [
        listing(1, "2015-01-10", 40.0),
        listing(2, "2015-01-20", None),
        listing(3, "2015-02-01", -3.0),
        listing(4, "2014-12-15", 20.0),
    ]
    report = rows_by(
        inventory.active_inventory_by_month(build_tables(spark, listings, []), "2015-01", "2015-03"), "month_start"
    )
    jan, feb, mar = (report[day(d)] for d in ("2015-01-01", "2015-02-01", "2015-03-01"))
    assert (jan.active_at_end, jan.published, jan.removed) == (2, 2, 2)
    assert (feb.active_at_end, feb.published, feb.removed) == (1, 1, 1)
    assert (mar.active_at_end, mar.published, mar.removed) == (1, 0, 0)


@pytest.mark.parametrize(
    "name, normal",
    [("Санкт-Петербург", "санкт-петербург"), ("  САНКТ-ПЕТЕРБУРГ\t", "санкт-петербург"), ("Новосёлки  Старые", "новоселки старые")],
)
def test_normalized_name(spark, name, normal):
    assert spark.range(1).select(E.normalized_name(F.lit(name))).collect()[0][0] == normal
