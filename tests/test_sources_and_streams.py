"""Typed reads, saved reports and the streaming intake."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from listing_analytics import jobs
from listing_analytics.sources import sinks
from listing_analytics.sources.tables import ADVERTISEMENT_SCHEMA, SchemaMismatchError, read_table
from listing_analytics.streaming import listings as streams
from tests.conftest import assert_same_rows, data_dir, location


def fresh(scratch, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def test_missing_column_fails(spark, scratch):
    folder = fresh(scratch, "missing")
    spark.range(3).withColumnRenamed("id", "city_id").write.parquet(os.path.join(folder, "city.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_table(spark, folder, "city")


def test_uncastable_value_fails(spark, scratch):
    folder = fresh(scratch, "uncastable")
    # Made-up rows for the test: one price is not a number.
    rows = [(1, "2016-01-01", "5", "100"), (2, "2016-01-02", "7", "not a price")]
    spark.createDataFrame(rows, "id long, first_day_exposition string, days_exposition string, last_price string").write.parquet(
        os.path.join(folder, "advertisement.parquet")
    )
    with pytest.raises(Exception):
        jobs.typed_table_scan(spark, folder, "advertisement").collect()


def test_typed_scan_counts(spark):
    row = jobs.typed_table_scan(spark, location("sf0.01"), "advertisement").collect()[0]
    raw = spark.read.parquet(os.path.join(location("sf0.01"), "advertisement.parquet"))
    assert row.row_count == raw.count()
    assert row.distinct_keys == raw.select("id").distinct().count()


def test_publish_replaces_and_round_trips(spark, scratch):
    out = fresh(scratch, "activity")
    first = jobs.publish_activity_report(spark, location("sf0.001"), output=out)
    again = jobs.publish_activity_report(spark, location("sf0.001"), output=out)
    expected = jobs.activity_segments(spark, location("sf0.001"))
    assert first.dtypes == expected.dtypes
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in expected.collect()])
    current = sinks.read_table_snapshot(spark, out, expected.schema)
    assert current.count() == expected.count()


def test_dashboard_extract_keeps_types(spark, scratch):
    out = fresh(scratch, "dashboard")
    table = jobs.dashboard_extract(spark, location("sf0.001"), output=out)
    assert dict(table.dtypes)["publish_month"] == "date"
    assert table.count() == jobs.market_slice(spark, location("sf0.001")).count()


def _split_into_files(spark, folder, parts):
    ads = spark.read.parquet(os.path.join(location("sf0.001"), "advertisement.parquet"))
    chunks = ads.randomSplit([1.0] * parts, seed=5)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part{i}")
        chunk.write.parquet(path)
        paths.append(path)
    return ads, paths


def test_stream_intake_survives_restart(spark, scratch):
    staging = fresh(scratch, "staging")
    source = fresh(scratch, "arrivals")
    out = os.path.join(fresh(scratch, "stream-out"), "listings")
    ads, parts = _split_into_files(spark, staging, 4)

    def arrive(part):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(part, name), os.path.join(source, f"{os.path.basename(part)}-{name}"))

    arrive(parts[0])
    arrive(parts[1])
    halfway = streams.ingest_listings_stream(spark, source, out, max_files_per_trigger=1)
    assert halfway.count() == halfway.select("id").distinct().count()
    arrive(parts[2])
    arrive(parts[3])
    final = streams.ingest_listings_stream(spark, source, out, max_files_per_trigger=1)
    expected = ads.dropDuplicates(["id"])
    assert final.count() == expected.count()
    assert_same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()])


def test_monthly_stream_matches_batch(spark, scratch):
    staging = fresh(scratch, "staging-m")
    source = fresh(scratch, "arrivals-m")
    out = os.path.join(fresh(scratch, "stream-m"), "monthly")
    ads, parts = _split_into_files(spark, staging, 3)
    for part in parts[:2]:
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(part, name), os.path.join(source, f"{os.path.basename(part)}-{name}"))
    streams.publication_month_stats_stream(spark, source, out, max_files_per_trigger=1)
    for name in os.listdir(parts[2]):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(parts[2], name), os.path.join(source, f"last-{name}"))
    final = streams.publication_month_stats_stream(spark, source, out, max_files_per_trigger=1)
    expected = (
        ads.dropDuplicates(["id"])
        .groupBy(F.trunc("first_day_exposition", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("publish_count"), F.count_if(F.col("days_exposition").isNull()).alias("active_count"))
    )
    assert_same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in expected.collect()])


def test_stream_job_on_table_folder(spark):
    table = jobs.ingest_listings_stream(spark, location("sf0.001"))
    assert table.dtypes == [(f.name, f.dataType.simpleString()) for f in ADVERTISEMENT_SCHEMA]
    assert table.count() == spark.read.parquet(os.path.join(location("sf0.001"), "advertisement.parquet")).select("id").distinct().count()


ODD = os.path.join(data_dir(), "odd")


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables")
@pytest.mark.parametrize(
    "name",
    [
        "activity_segments",
        "monthly_seasonality",
        "numeric_profile",
        "listing_quality_issues",
        "flat_quality_issues",
        "market_summary_by_settlement",
        "settlement_name_variants",
        "unit_price_quantiles_by_region",
        "exposure_survival_curve",
        "activity_report_row_accounting",
    ],
)
def test_reports_run_on_odd_tables(spark, name):
    rows = getattr(jobs, name)(spark, ODD).collect()
    assert rows is not None


def test_ingest_saves_clean_listings_flats_and_quarantine(spark, scratch):
    out = fresh(scratch, "ingest")
    listings = jobs.ingest_listings(spark, location("sf0.001"), output=out)
    raw = spark.read.parquet(os.path.join(location("sf0.001"), "advertisement.parquet"))
    assert listings.count() == raw.select("id").distinct().count()
    assert_same_rows([tuple(r) for r in listings.collect()], [tuple(r) for r in raw.dropDuplicates(["id"]).collect()])
    flats = sinks.read_table_snapshot(spark, os.path.join(out, "flats"), read_table(spark, location("sf0.001"), "flats").schema)
    assert flats.count() == spark.read.parquet(os.path.join(location("sf0.001"), "flats.parquet")).count()
    issues = sinks.read_table_snapshot(
        spark, os.path.join(out, "listing_quality_issues"), jobs.listing_quality_issues(spark, location("sf0.001")).schema
    )
    expected = jobs.listing_quality_issues(spark, location("sf0.001"))
    assert_same_rows([tuple(r) for r in issues.collect()], [tuple(r) for r in expected.collect()])
