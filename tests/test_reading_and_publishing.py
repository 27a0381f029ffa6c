"""Replaced snapshots, streams with unusual columns, command-line parameters and reports without data."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from listing_analytics import jobs
from listing_analytics.__main__ import parameter
from listing_analytics.plans.seasonality import seasonal_price_spread
from listing_analytics.sources import sinks
from listing_analytics.streaming import listings as streams
from tests.conftest import location


def test_an_empty_report_replaces_an_earlier_one(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    report = spark.range(6).withColumn("region", F.col("id") % 2)
    sinks.publish_table(report, folder, ["region"])
    assert sinks.read_table_snapshot(spark, folder, report.schema).count() == 6
    sinks.publish_table(report.where("false"), folder, ["region"])
    assert sinks.read_table_snapshot(spark, folder, report.schema).count() == 0


def test_streams_read_columns_as_the_batch_intake_does(spark, scratch):
    rows = spark.read.parquet(os.path.join(location("sf0.001"), "advertisement.parquet")).limit(50)
    source, output = (os.path.join(tempfile.mkdtemp(dir=scratch), name) for name in ("in", "out"))
    rows.withColumn("last_price", F.col("last_price").cast("string")).withColumn("note", F.lit("x")).write.parquet(source)
    table = streams.ingest_listings_stream(spark, source, output)
    assert dict(table.dtypes)["last_price"] == "double" and table.where("note = 'x'").count() == table.count() > 0
    rows.drop("last_price").write.parquet(source + "-missing")
    with pytest.raises(Exception, match="last_price"):
        streams.ingest_listings_stream(spark, source + "-missing", output + "-missing")


def test_spread_has_three_rows_without_data(spark):
    empty = spark.createDataFrame([], "avg_price_per_sqm_pub decimal(38,2), avg_price_per_sqm_rem decimal(38,2)")
    assert [tuple(r) for r in seasonal_price_spread(empty).collect()] == [(n, None, None, None) for n in ("publication", "removal", "pooled")]


def test_parameters_from_the_command_line(spark):
    assert [parameter(x) for x in ("10", "1.5", "studio", "2017-01-01")] == [10, 1.5, "studio", "2017-01-01"]
    slices = [jobs.market_slice(spark, location("sf0.001"), room_classes=x).count() for x in ("studio", ["studio"], parameter("1"), ["1"])]
    assert slices[0] == slices[1] > 0 and slices[2] == slices[3] > 0
