"""The distributed exact percentiles equal Spark's built-in exact aggregates."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listing_analytics.operators import percentiles
from listing_analytics.operators.percentiles import Percentile, aggregate_with_percentiles, exact_percentiles

SPECS = {
    "median": Percentile("v", 0.5),
    "p99": Percentile("v", 0.99),
    "p01": Percentile("v", 0.01),
    "d99": Percentile("v", 0.99, "disc"),
    "d01": Percentile("v", 0.01, "disc"),
    "d50": Percentile("v", 0.5, "disc"),
}


def builtin(df, by):
    aggs = []
    for name, s in SPECS.items():
        if s.kind == "cont":
            aggs.append(F.percentile(s.column, s.p).alias(name))
        else:
            aggs.append(F.expr(f"percentile_disc({s.p}) WITHIN GROUP (ORDER BY {s.column})").alias(name))
    return df.groupBy(*by).agg(*aggs)


def compare(df, by, accuracy=10000):
    result = exact_percentiles(df, SPECS, by=by, accuracy=accuracy)
    got = {tuple(r[k] for k in by): r for r in result.collect()}
    expected = {tuple(r[k] for k in by): r for r in builtin(df, by).collect()}
    for key, row in expected.items():
        if all(row[name] is None for name in SPECS):
            assert key not in got
            continue
        for name in SPECS:
            a, b = got[key][name], row[name]
            assert (a is None) == (b is None), (key, name, a, b)
            if b is not None:
                assert a == pytest.approx(b, rel=1e-12, abs=1e-12), (key, name, a, b)


def test_percentile_kinds_on_small_input(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    row = exact_percentiles(df, SPECS).collect()[0]
    assert row.median == 2.5
    assert row.p99 == pytest.approx(3.97)
    assert (row.d01, row.d99) == (1.0, 4.0)


def test_grouped_with_ties_nulls_and_null_keys(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(30000):
        g = rng.choice(["a", "b", None, "hot", "hot", "hot"])
        v = rng.choice([None, 7.0, 7.0, float(rng.randint(0, 5)), rng.random() * 1000])
        rows.append((g, v))
    rows += [("solo", 3.0), ("pair", 1.0), ("pair", 2.0), ("empty", None)]
    compare(spark.createDataFrame(rows, "g string, v double"), ["g"])


def test_global_empty_input_has_no_row(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_percentiles(df, SPECS).count() == 0


def test_aggregate_with_percentiles(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 4.0), ("b", None), (None, 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {
        r.g: (r.n, r.med)
        for r in aggregate_with_percentiles(
            df, ["g"], [F.count(F.lit(1)).alias("n")], {"med": Percentile("v", 0.5)}
        ).collect()
    }
    assert got == {"a": (3, 2.0), "b": (1, None), None: (1, 5.0)}
    empty = aggregate_with_percentiles(
        df.where("false"), [], [F.count(F.lit(1)).alias("n")], {"med": Percentile("v", 0.5)}
    ).collect()
    assert [(r.n, r.med) for r in empty] == [(0, None)]


def test_fallback_when_windows_miss(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y"]), rng.random()) for _ in range(5000)]
    compare(spark.createDataFrame(rows, "g string, v double"), ["g"], accuracy=10)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "c"]),
            st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_matches_builtin_on_generated_rows(spark, rows):
    compare(spark.createDataFrame(rows, "g string, v double"), ["g"])


def test_result_does_not_depend_on_partitioning(spark):
    rng = random.Random(11)
    df = spark.createDataFrame([(rng.choice("pq"), rng.random()) for _ in range(3000)], "g string, v double")
    one = sorted(exact_percentiles(df.coalesce(1), SPECS, by=["g"]).collect())
    many = sorted(exact_percentiles(df.repartition(13), SPECS, by=["g"]).collect())
    assert one == many


def test_few_valued_columns_equal_ranked_ones(spark):
    rng = random.Random(5)
    df = spark.createDataFrame([(rng.choice("ab"), float(rng.randint(0, 9))) for _ in range(2000)], "g string, rooms double")
    both = {
        f"{column}{kind}": Percentile(column, 0.9, kind) for column in ("rooms", "v") for kind in ("cont", "disc")
    }
    for r in aggregate_with_percentiles(df.withColumn("v", F.col("rooms")), ["g"], [F.count("*").alias("n")], both).collect():
        assert (r.roomscont, r.roomsdisc) == (r.vcont, r.vdisc)


def test_windows_that_miss_are_widened(spark, monkeypatch):
    monkeypatch.setattr(percentiles, "_bracket", lambda p, accuracy: (0.2, 0.3))
    rng = random.Random(31)
    compare(spark.createDataFrame([(rng.choice("xy"), rng.random()) for _ in range(3000)], "g string, v double"), ["g"])


def test_sliced_ranking_with_a_hot_group_ties_and_null_keys(spark):
    rng = random.Random(17)
    rows = []
    for _ in range(20000):
        g = rng.choice(["hot", "hot", "hot", "hot", "a", None])
        v = rng.choice([None, 7.0, 7.0, float(rng.randint(0, 5)), rng.random() * 1000])
        rows.append((g, v))
    rows += [("solo", 3.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    # Keep every range partition, so the hot group spans several slices.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        compare(df, ["g"])
    finally:
        spark.conf.set(key, before)


def test_sliced_ranking_when_windows_miss(spark):
    rng = random.Random(23)
    rows = [(rng.choice(["x", "y"]), rng.random()) for _ in range(5000)]
    compare(spark.createDataFrame(rows, "g string, v double"), ["g"], accuracy=10)


def test_sliced_ranking_of_a_global_percentile(spark):
    rng = random.Random(29)
    df = spark.createDataFrame([(rng.random() * 50,) for _ in range(4000)], "v double")
    compare(df, [])
