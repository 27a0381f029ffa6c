"""Reports against rows worked out by hand from small tables."""

from __future__ import annotations

import pytest

from listing_analytics.plans import activity
from tests.helpers import build_tables, flat, listing, padded_flats


@pytest.fixture(scope="module")
def tables(spark):
    """Four core-city listings, one of them larger, and one in the province; large unlisted flats lift the outlier limits."""
    listings = [
        listing(1, days=10, price=5_000_000),
        listing(2, days=30, price=6_000_000),
        listing(3, days=100, price=7_000_000),
        listing(4, days=200, price=9_000_000),
        listing(5, days=5, price=4_000_000),
        listing(6, "2014-12-31", days=5, price=1_000_000),
    ]
    flats = [flat(1), flat(2), flat(3), flat(4, total_area=90, rooms=4), flat(5, city_id="VSV"), flat(6)]
    unlisted = padded_flats(100, 20, total_area=500, rooms=9, balcony=9)
    return build_tables(spark, listings, flats + unlisted)


def test_regional_price_ratio(tables):
    rows = activity.regional_price_ratio(activity.activity_segments(tables)).collect()
    bands = {r.activity_category: (r.spb_avg_price_per_sqm, r.lenobl_avg_price_per_sqm, r.price_ratio) for r in rows}
    # 5 and 6 million for 50 square metres each, against 4 million.
    assert tuple(map(float, bands["1-30 days"])) == (110_000, 80_000, 1.375)
    others = [values for band, values in bands.items() if band != "1-30 days"]
    assert sorted(float(core) for core, _, _ in others) == [100_000, 140_000]
    assert all(province is None and ratio is None for _, province, ratio in others)


def test_liquidity_segments(tables):
    rows = activity.liquidity_segments(tables).collect()
    found = sorted((r.listing_count, r.fast_count, float(r.fast_share_pct), r.fast_rank) for r in rows)
    # The province's only listing; the larger core flat; three equal core flats, two of them removed within 30 days.
    assert found == [(1, 0, 0.0, 2), (1, 1, 100.0, 1), (3, 2, 66.67, 1)]
