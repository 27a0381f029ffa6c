"""Reports whose every row is worked out by hand from five listings."""

import datetime as dt
from decimal import Decimal

import pytest

from listing_analytics.plans import activity, profiling, seasonality
from tests.helpers import CORE, TOWN, build_tables, flat, listing, padded_flats

PROVINCE, VILLAGE = "ЛенОбл", "посёлок"
JANUARY, FEBRUARY = "Январь", "Февраль"


@pytest.fixture(scope="module")
def tables(spark):
    """Unit prices of 100, 120 and 110 thousand in the core city, 60 in a town and 40 in a village.

    They leave on 30 January 2015, 24 February 2015, never, 2 May 2016 and 15 February 2016.
    Large unlisted flats lift the outlier limits.
    """
    listings = [
        listing(1, "2015-01-20", 10, 5_000_000),
        listing(2, "2015-01-25", 30, 4_800_000),
        listing(3, "2016-01-05", None, 11_000_000),
        listing(4, "2016-02-01", 91, 3_000_000),
        listing(5, "2016-02-10", 5, 2_000_000),
    ]
    flats = [
        flat(1, floor=1),
        flat(2, total_area=40, rooms=1, balcony=0, floor=9),
        flat(3, total_area=100, rooms=0, balcony=None),
        flat(4, "VSV", rooms=3, balcony=2),
        flat(5, "VSV", "V"),
    ]
    return build_tables(spark, listings, flats + padded_flats(100, 20, total_area=500, rooms=9, balcony=9))


def rows(df, *columns):
    plain = lambda value: float(value) if isinstance(value, Decimal) else value
    return sorted((tuple(plain(value) for value in row) for row in df.select(*(columns or df.columns)).collect()), key=repr)


def month(year, number):
    return dt.date(year, number, 1)


SEASONS = [
    # Three listings come in January and one in February; one of each month's removals has a month with publications.
    (1, JANUARY, 3, 75.0, 1, 50.0, 110000.0, 63.3, 100000.0, 50.0, 1, 1),
    (2, FEBRUARY, 1, 25.0, 1, 50.0, 60000.0, 50.0, 120000.0, 40.0, 2, 1),
]


def test_months_of_the_year(tables):
    seasons = seasonality.monthly_seasonality(tables)
    assert rows(seasons) == SEASONS
    assert rows(seasonality.supply_demand_gap(seasons)) == [(1, JANUARY, 2, 25.0), (2, FEBRUARY, 0, -25.0)]
    assert rows(seasonality.seasonal_price_spread(seasons)) == [
        ("pooled", 60000.0, 120000.0, 100.0), ("publication", 60000.0, 110000.0, 83.33), ("removal", 100000.0, 120000.0, 20.0)
    ]
    assert rows(seasonality.publication_month_stats(tables)) == [(1, 3, 110000.0, 63.3), (2, 1, 60000.0, 50.0)]
    assert rows(seasonality.removal_month_stats(tables)) == [(1, 1, 100000.0, 50.0), (2, 1, 120000.0, 40.0), (5, 1, 60000.0, 50.0)]


def test_months_of_the_year_within_groups(tables):
    assert rows(seasonality.seasonality_by_region(tables)) == [
        (PROVINCE, 2, FEBRUARY, 1, 100.0, None, None, 60000.0, 50.0, None, None, 1, 1),
        (CORE, 1, JANUARY, 3, 100.0, 1, 100.0, 110000.0, 63.3, 100000.0, 50.0, 1, 1),
    ]
    assert rows(seasonality.seasonality_by_settlement_type(tables)) == [
        *[(TOWN, *season) for season in SEASONS],
        (VILLAGE, 2, FEBRUARY, 1, 100.0, 1, 100.0, 40000.0, 50.0, 40000.0, 50.0, 1, 1),
    ]
    assert rows(seasonality.seasonality_by_year(tables)) == [
        (2015, 1, 2, 1, 100.0, 50.0), (2015, 2, 0, 1, 0.0, 50.0), (2016, 1, 1, 0, 50.0, 0.0), (2016, 2, 1, 0, 50.0, 0.0), (2016, 5, 0, 1, 0.0, 100.0)
    ]


def test_calendar_months(tables):
    assert rows(seasonality.calendar_month_series(tables)) == [
        (month(2015, 1), 2, 1), (month(2015, 2), 0, 1), (month(2016, 1), 1, 0), (month(2016, 2), 1, 0), (month(2016, 5), 0, 1)
    ]
    rolling = {row[0]: row[1:] for row in rows(seasonality.rolling_12_month_publications(tables))}
    assert len(rolling) == 37 and min(rolling) == month(2015, 12) and max(rolling) == month(2018, 12)
    assert rolling[month(2015, 12)] == (2, 2, None)
    assert rolling[month(2016, 1)] == (1, 1, -50.0)
    assert rolling[month(2016, 2)] == (2, 0, 0.0)
    assert rolling[month(2017, 2)] == (0, 1, -100.0)
    assert rolling[month(2018, 2)] == (0, 0, None)


def test_segments_of_other_groups(tables):
    core = [(CORE, "1-30 days", 2, 110000.0, 45.0, 1.5, 0.5, 0.0, 50.0, 50.0), (CORE, "non category", 1, 110000.0, 100.0, 0.0, None, 100.0, 0.0, 0.0)]
    province = (PROVINCE, "91-180 days", 1, 60000.0, 50.0, 3.0, 2.0, 0.0, 0.0, 0.0)
    village = (PROVINCE, "1-30 days", 1, 40000.0, 50.0, 2.0, 1.0, 0.0, 0.0, 0.0)
    columns = ["region", "activity_category", *[c for c in activity.SEGMENT_COLUMNS if c not in ("region_share_pct", "avg_ceiling_height")]]
    by_kind, by_year = activity.activity_segments_by_settlement_type(tables), activity.yearly_activity_segments(tables)
    assert rows(by_kind, "type", *columns) == [(TOWN, *province), (TOWN, *core[0]), (TOWN, *core[1]), (VILLAGE, *village)]
    assert rows(by_year, "publication_year", *columns) == [(2015, *core[0]), (2016, *province), (2016, *core[1])]
    assert [row[-1] for row in rows(by_kind, "type", "region", "activity_category", "region_share_pct")] == [100.0, 66.67, 33.33, 100.0]
    assert {row[0] for row in rows(by_year, "region_share_pct")} == {100.0}
    assert rows(activity.activity_feature_means(tables)) == [
        (PROVINCE, "91-180 days", 1, 3.0, 2.0), (CORE, "1-30 days", 2, 1.5, 0.5), (CORE, "non category", 1, 0.0, None)
    ]


def test_prices_by_group(tables):
    assert rows(activity.active_vs_removed_price(tables)) == [(PROVINCE, 0, 1, None, 60000.0, None), (CORE, 1, 2, 110000.0, 110000.0, 0.0)]
    assert rows(activity.room_class_price_stats(tables)) == [
        (PROVINCE, "3+", 1, 60000.0, 60000.0, 91.0, 0.0),
        (CORE, "1", 1, 120000.0, 120000.0, 30.0, 0.0),
        (CORE, "2", 1, 100000.0, 100000.0, 10.0, 0.0),
        (CORE, "studio", 1, 110000.0, 110000.0, None, 100.0),
    ]
    assert rows(activity.unit_price_by_year(tables)) == [
        (PROVINCE, 2016, 1, 60000.0, 60000.0, None), (CORE, 2015, 2, 110000.0, 110000.0, None), (CORE, 2016, 1, 110000.0, 110000.0, 0.0)
    ]
    deciles = {row[:3]: row[3:] for row in rows(activity.unit_price_deciles_by_band(tables))}
    assert deciles[CORE, "1-30 days", 2] == (100000.0,) * 5 + (120000.0,) * 4
    bands = rows(activity.days_on_market_by_price_band(tables), "region", "min_price_per_sqm", "median_days", "fast_pct", "active_pct")
    assert bands == [
        (PROVINCE, 60000.0, 91.0, 0.0, 0.0), (CORE, 100000.0, 10.0, 100.0, 0.0), (CORE, 110000.0, None, 0.0, 100.0), (CORE, 120000.0, 30.0, 100.0, 0.0)
    ]


def test_floors_and_lookups(tables):
    assert rows(activity.floor_position_by_band(tables)) == [
        (PROVINCE, "91-180 days", "middle", 1, 100.0),
        (CORE, "1-30 days", "first", 1, 50.0),
        (CORE, "1-30 days", "last", 1, 50.0),
        (CORE, "non category", "middle", 1, 100.0),
    ]
    found = rows(profiling.flat_settlement_lookup(tables).where("id < 6"), "id", "city", "type")
    assert found == [(1, CORE, TOWN), (2, CORE, TOWN), (3, CORE, TOWN), (4, "Всеволожск", TOWN), (5, "Всеволожск", VILLAGE)]
