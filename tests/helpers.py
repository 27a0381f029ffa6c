"""Builders of small listing tables for tests."""

from __future__ import annotations

import datetime as dt

from listing_analytics.sources.tables import (
    ADVERTISEMENT_SCHEMA,
    CITY_SCHEMA,
    FLATS_SCHEMA,
    SETTLEMENT_TYPE_SCHEMA,
    ListingTables,
)

CORE = "Санкт-Петербург"
TOWN = "город"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _float(value):
    return None if value is None else float(value)


def flat(id, city_id="SPB", type_id="T", total_area=50.0, rooms=2, balcony=1.0, ceiling_height=None, floor=3, floors_total=9):
    return (
        id, city_id, type_id, _float(total_area), rooms, _float(balcony), _float(ceiling_height), floor, floors_total
    )


def listing(id, published="2016-05-10", days=10.0, price=5_000_000.0):
    return (id, day(published) if isinstance(published, str) else published, _float(days), _float(price))


def build_tables(spark, listings, flats, cities=None, kinds=None) -> ListingTables:
    cities = cities if cities is not None else [("SPB", CORE), ("VSV", "Всеволожск")]
    kinds = kinds if kinds is not None else [("T", TOWN), ("V", "посёлок")]
    return ListingTables(
        advertisement=spark.createDataFrame(listings, ADVERTISEMENT_SCHEMA),
        flats=spark.createDataFrame(flats, FLATS_SCHEMA),
        city=spark.createDataFrame(cities, CITY_SCHEMA),
        settlement_type=spark.createDataFrame(kinds, SETTLEMENT_TYPE_SCHEMA),
    )


def padded_flats(start_id: int, count: int, **overrides):
    """Ordinary flats that keep percentile limits far from the flats under test."""
    return [flat(start_id + i, **overrides) for i in range(count)]
