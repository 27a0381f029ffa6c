"""Listings of one flat under several ids, comparable listings, merged extracts and the scheduled run."""

import tempfile

import pytest
from pyspark.sql import functions as F

from listing_analytics import jobs
from listing_analytics.plans import offers
from listing_analytics.sources import merging, sinks
from listing_analytics.sources.tables import LISTING_TABLE_SCHEMAS, load_tables, read_table
from tests.conftest import assert_same_rows, location
from tests.helpers import build_tables, flat, listing

REFRESHED = {
    "listing_issues": jobs.listing_quality_issues,
    "flat_issues": jobs.flat_quality_issues,
    "activity_segments": jobs.activity_segments,
    "monthly_seasonality": jobs.monthly_seasonality,
}


def periods(spark, listings, flats=None, **parameters):
    flats = flats or [flat(id) for id in sorted({row[0] for row in listings})]
    found = offers.relisting_periods(build_tables(spark, listings, flats), **parameters).collect()
    return {r.first_id: (r.last_id, r.listing_count, r.days_on_offer, r.price_change_pct) for r in found}


def test_a_gap_of_exactly_the_limit_continues_a_period(spark):
    listings = [listing(1, "2016-01-01", 10, 100), listing(2, "2016-02-10", 5, 90), listing(3, "2016-03-17", 1, 80)]
    # Listing 2 starts 30 days after the end of listing 1, listing 3 starts 31 days after the end of listing 2.
    assert periods(spark, listings) == {1: (2, 2, 45.0, pytest.approx(-10)), 3: (3, 1, 1.0, 0.0)}
    assert len(periods(spark, listings, gap_days=29)) == 3
    assert periods(spark, listings, gap_days=31)[1][:3] == (3, 3, 77.0)


def test_the_latest_end_counts_not_the_end_of_the_last_listing(spark):
    listings = [listing(1, "2016-01-01", 300, 0), listing(2, "2016-02-01", 1, 90), listing(3, "2016-11-20", 2.5, 80)]
    # 27 October is the latest end; the listing in between ended in February. The first price is 0.
    assert periods(spark, listings) == {1: (3, 3, 326.5, None)}


def test_active_listings_never_end_and_same_day_listings_are_ordered_by_id(spark):
    listings = [
        listing(5, "2016-01-01", None, 50), listing(4, "2016-01-01", -3, 100), listing(6, "2018-01-01", 1, None),
        listing(7, "2018-01-01", 1, 75),
    ]
    assert periods(spark, listings * 2) == {4: (7, 4, None, -25.0)}
    others = [flat(4), flat(5, total_area=51), flat(6, rooms=None), flat(7, city_id="VSV")]
    assert set(periods(spark, listings, others)) == {4, 5, 7}


def test_active_listings_without_comparables_stay(spark):
    listings = [listing(1, days=None, price=500), listing(2, days=None, price=500), listing(3, "2017-01-01", 5, 300), listing(4, "2017-01-02", 5, 500)]
    listings += [listing(5, "2016-12-31", 5, 9000), listing(6, "2018-01-01", 5, 9000), listing(7, days=None, price=0)]
    flats = [flat(1, total_area=50), flat(2, total_area=49.9), flat(3, total_area=50), flat(4, total_area=50), flat(5), flat(6, total_area=60), flat(7)]
    rows = {r.id: r for r in offers.active_listing_price_check(build_tables(spark, listings, flats)).collect()}
    assert set(rows) == {1, 2}
    assert tuple(rows[1])[1:4] == (10.0, 2, 8.0) and rows[1].premium_pct == pytest.approx(25)
    assert tuple(rows[2])[2:] == (0, None, None)


def test_listings_as_of_a_day(spark):
    listings = [
        listing(1, "2018-12-30", 2.0), listing(2, "2018-12-30", 1.5), listing(3, "2018-12-31", None), listing(4, "2019-01-01", 1.0),
    ]
    tables = build_tables(spark, listings * 2, [])
    stored = merging.listings_as_of(tables.advertisement, "2018-12-31")
    # Listing 1 is removed at the midnight that ends the day, listing 2 twelve hours before.
    assert {r.id: r.days_exposition for r in stored.collect()} == {1: None, 2: 1.5, 3: None}
    changes = {r.id: r.change for r in merging.merge_listings(stored, tables.advertisement).collect()}
    assert changes == {1: "removed", 2: "unchanged", 3: "unchanged", 4: "new"}


def test_ids_missing_from_the_extract_stay(spark):
    stored = build_tables(spark, [listing(1, price=5), listing(2, price=6)], []).advertisement
    extract = build_tables(spark, [listing(2, price=7)], []).advertisement
    rows = merging.merge_listings(stored, extract).collect()
    assert {r.id: (r.last_price, r.change) for r in rows} == {1: (5.0, "unchanged"), 2: (7.0, "unchanged")}


@pytest.mark.parametrize("as_of", ["2018-12-31", "2013-01-01", "2030-01-01"])
def test_a_second_merge_changes_nothing(spark, scratch, as_of):
    output = tempfile.mkdtemp(dir=scratch)
    merged = jobs.merge_listing_extract(spark, location("odd"), output, as_of).drop("change").collect()
    extract = read_table(spark, location("odd"), "advertisement")
    assert_same_rows(merged, extract.dropDuplicates(["id"]).select(*merging.LISTING_COLUMNS).collect())
    again = merging.update_stored_listings(spark, output, extract)
    assert_same_rows(again.drop("change").collect(), merged)
    assert again.where("change <> 'unchanged'").isEmpty()


def test_a_refresh_replaces_seven_tables(spark, scratch):
    output = tempfile.mkdtemp(dir=scratch)
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in jobs.refresh_reports(spark, location("odd"), output).collect()}
    assert len(counts) == 7
    assert counts["listings"] == read_table(spark, location("odd"), "advertisement").select("id").distinct().count()
    for name, report in REFRESHED.items():
        saved = spark.read.parquet(f"{output}/{name}")  # what any reader of the folder sees
        expected = report(spark, location("odd"))
        assert saved.count() == counts[name]
        assert_same_rows(saved.select(*expected.columns).collect(), expected.collect())


def test_a_failed_refresh_leaves_earlier_tables_alone(spark, scratch):
    output, source = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    before = jobs.refresh_reports(spark, location("odd"), output).collect()
    for name in LISTING_TABLE_SCHEMAS:
        table = read_table(spark, location("odd"), name)
        if name == "flats":
            table = table.withColumn("floor", F.when(F.col("id") % 2 == 0, "ground").otherwise("1"))
        table.write.parquet(f"{source}/{name}.parquet")
    with pytest.raises(Exception, match="floor"):
        jobs.refresh_reports(spark, source, output)
    assert [spark.read.parquet(f"{output}/{r.table_name}").count() for r in before] == [r.row_count for r in before]


@pytest.mark.parametrize("name", ["publish_activity_report", "publish_seasonality_report", "dashboard_extract"])
def test_a_plain_read_after_two_runs_gives_the_table_once(spark, scratch, name):
    output = tempfile.mkdtemp(dir=scratch)
    getattr(jobs, name)(spark, location("odd"), output)
    returned = getattr(jobs, name)(spark, location("odd"), output)
    assert_same_rows(spark.read.parquet(output).select(*returned.columns).collect(), returned.collect())


def test_readers_find_the_earlier_version_while_it_is_being_replaced(spark, scratch):
    output, table = tempfile.mkdtemp(dir=scratch), spark.range(3)
    sinks.publish_table(table, output, run_id="a")
    sinks.stage_table(spark.range(9), output, "b")
    assert sinks.read_table_snapshot(spark, output, table.schema).count() == 3
    sinks.hide_snapshots(spark, output, keep="b")
    assert sinks.read_table_snapshot(spark, output, table.schema).count() == 3
    assert sinks.show_staged(spark, output, "b", table.schema).count() == 9 == spark.read.parquet(output).count()


def test_only_changed_months_are_written_again(spark, scratch):
    output = tempfile.mkdtemp(dir=scratch)
    months = jobs.refresh_dashboard_months(spark, location("odd"), output, "2018-01-31").collect()
    expected = jobs.dashboard_extract(spark, location("odd"), tempfile.mkdtemp(dir=scratch))
    assert_same_rows(spark.read.parquet(output).select(*expected.columns).collect(), expected.collect())
    assert 0 < sum(r.rewritten for r in months) < len(months)
    files = lambda: {row[0] for row in spark.read.parquet(output).select(F.input_file_name()).distinct().collect()}
    before = files()
    again = merging.update_dashboard_months(spark, output, load_tables(spark, location("odd"))).collect()
    assert len(again) == len(months) and not any(r.rewritten or r.new_count or r.changed_count for r in again)
    assert files() == before


def test_outlook_of_active_listings(spark):
    end = "2016-04-10"
    removed = [listing(i, "2016-01-01", days) for i, days in enumerate([10, 20, 30, 40.5, 60, 100])]
    active = [listing(10, "2016-04-01", None), listing(11, "2016-03-11", None), listing(12, "2016-01-01", None), listing(13, "2016-05-01", None)]
    rows = offers.active_listing_outlook(build_tables(spark, removed + active, [flat(i) for i in range(14)]), end, 15).collect()
    rows = {r.id: (r.age_days, r.removal_pct, r.median_days_left) for r in rows}
    times = sorted([10, 20, 30, 40.5, 60, 100, 9, 30, 100])

    def survival(at):
        result = 1.0
        for time in [10, 20, 30, 40.5, 60, 100]:
            if time <= at:
                result *= 1 - 1 / sum(t >= time for t in times)
        return result

    def left(age):
        steps = [t - age for t in [10, 20, 30, 40.5, 60, 100] if t > age and survival(t) <= survival(age) / 2 * (1 + 1e-9)]
        return min(steps, default=None)

    assert rows == {i: (age, pytest.approx((1 - survival(age + 15) / survival(age)) * 100), left(age)) for i, age in ((10, 9), (11, 30), (12, 100))}
    # Of the nine listings, survival falls to 7/8, 6/8, 5/8 and, after 40.5 days, 15/32.
    assert rows[12][2] is None and rows[10][2] == 31.5


def test_no_listing_matches_two_sales(spark):
    rows = jobs.match_sales_to_listings(spark, location("sf0.01"), 10_000).where("id IS NOT NULL")
    assert rows.count() == rows.select("id").distinct().count() > 0
