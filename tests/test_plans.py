"""Physical plans: pushdown, one scan where promised, no Python evaluation, hot keys."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from listing_analytics import jobs
from listing_analytics.operators import percentiles
from listing_analytics.operators.checkpoints import materialize
from listing_analytics.plans import activity, market, profiling, quality, sales
from listing_analytics.sources.tables import SALE_REGISTRY_SCHEMA
from tests.conftest import location
from tests.helpers import build_tables, day, flat, listing


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["activity_segments", "monthly_seasonality", "market_summary_by_month", "unit_price_quantiles_by_region", "numeric_profile"],
)
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(jobs, name)(spark, location("sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_period_reaches_the_listing_scan(spark):
    text = plan_text(jobs.activity_segments(spark, location("sf0.01")))
    assert "GreaterThanOrEqual(first_day_exposition,2015-01-01)" in text
    assert "LessThan(first_day_exposition,2019-01-01)" in text


def test_numeric_profile_scans_flats_once_for_all_columns(spark, monkeypatch):
    """All measures and percentiles come from one aggregation."""
    plans = []
    monkeypatch.setattr(percentiles, "materialize", lambda df: plans.append(plan_text(df)) or materialize(df))
    plans.append(plan_text(jobs.numeric_profile(spark, location("sf0.01"))))
    assert sum(text.count("flats.parquet]") for text in plans) == 1


def test_lookups_are_broadcast(spark):
    text = plan_text(jobs.settlement_type_counts_by_city(spark, location("sf0.01")))
    assert "BroadcastHashJoin" in text


@pytest.mark.parametrize(
    "report",
    [
        profiling.listing_overview_for_city,
        profiling.listing_overview,
        activity.activity_report_row_accounting,
        activity.activity_rows,
    ],
)
def test_listings_meet_their_flats_in_every_shuffle_partition(spark, report):
    """Merged partitions would leave each task ever more listings to hold."""
    text = plan_text(report(build_tables(spark, [listing(1)], [flat(1)])))
    assert "REPARTITION_BY_NUM" in text


def test_saved_dashboard_rows_are_narrow_while_they_are_shuffled(spark):
    text = plan_text(market.dashboard_table_by_month(build_tables(spark, [listing(1)], [flat(1)])))
    shuffled = re.search(r"Input \[\d+\]: \[(.*)\]\nArguments: rangepartitioning", text)[1]
    columns = {column.split("#")[0] for column in shuffled.split(", ")}
    assert columns >= {"id", "publish_month"} and not columns & {"city", "type", "room_class", "price_per_sqm"}


def test_sales_are_matched_once_for_counts_and_median(spark, monkeypatch):
    plans = []
    for module in (percentiles, sales):
        monkeypatch.setattr(module, "materialize", lambda df: plans.append(plan_text(df)) or materialize(df))
    # The outlier rules drop the flat with the highest values.
    tables = build_tables(spark, [listing(1, days=10.0, price=100.0), listing(2)], [flat(1), flat(2, floor=4), flat(3, total_area=90, rooms=5, balcony=3)])
    sale = (7, day("2016-05-25"), 90.0, "SPB", 50.0, 2, 3, 9)
    result = sales.realised_price_by_band(spark.createDataFrame([sale], SALE_REGISTRY_SCHEMA), tables).collect()
    assert [(r.removed_count, r.sold_count, round(r.median_discount_pct, 9)) for r in result] == [(2, 1, 10.0)]
    assert sum("lag(" in text for text in plans) == 1


def test_one_id_with_a_third_of_all_rows(spark):
    # Made-up extract: listing 1 is copied 2,000 times among 6,000 rows.
    listings = [listing(1, "2016-02-01", None)] * 2000 + [listing(i, "2016-02-01", 5.0) for i in range(2, 4002)]
    flats = [flat(i) for i in range(1, 4002)]
    tables = build_tables(spark, listings, flats)
    overview = profiling.listing_overview(tables).collect()[0]
    assert (overview.total_count, overview.null_count) == (4001, 1)
    repeated = quality.repeated_listing_rows(tables).collect()
    assert [(r.id, r.row_count) for r in repeated] == [(1, 2000)]
    assert quality.flats_without_listing(tables).count() == 0
