"""Exact shares, ranks and ratios on worked numbers."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E


def shares(spark, counts):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "i int, n long")
    total = F.sum("n").over(Window.partitionBy())
    rank = F.rank().over(Window.orderBy(F.desc_nulls_first("n")))
    rows = df.select("i", E.percent("n", total).alias("share"), rank.alias("rank")).orderBy("i").collect()
    return [r.share for r in rows], [r.rank for r in rows]


def test_band_shares_of_one_region(spark):
    got, _ = shares(spark, [340, 864, 553, 873, 198])
    assert got == [12.02, 30.55, 19.55, 30.87, 7.00]
    got, _ = shares(spark, [1794, 3020, 2244, 3506, 653])
    assert got == [15.99, 26.92, 20.01, 31.26, 5.82]


def test_monthly_shares_and_ranks(spark):
    publications = [735, 1369, 1119, 1021, 891, 1224, 1149, 1166, 1341, 1437, 1569, 1024]
    got, ranks = shares(spark, publications)
    assert got == [5.23, 9.75, 7.97, 7.27, 6.34, 8.71, 8.18, 8.30, 9.55, 10.23, 11.17, 7.29]
    assert ranks == [12, 3, 8, 10, 11, 5, 7, 6, 4, 2, 1, 9]
    removals = [870, 740, 818, 765, 715, 771, 1108, 1137, 1238, 1360, 1301, 1175]
    got, ranks = shares(spark, removals)
    assert got == [7.25, 6.17, 6.82, 6.38, 5.96, 6.43, 9.23, 9.48, 10.32, 11.34, 10.84, 9.79]
    assert ranks == [7, 11, 8, 10, 12, 9, 6, 5, 3, 1, 2, 4]


def test_null_counts_rank_first(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 7)], "i int, n long")
    rank = F.rank().over(Window.orderBy(F.desc_nulls_first("n")))
    assert {r.i: r.r for r in df.select("i", rank.alias("r")).collect()} == {2: 1, 3: 2, 1: 3}


def test_price_ratio_and_spread(spark):
    row = spark.range(1).select(
        E.round_ratio(F.lit(108920), F.lit(71908), 3).alias("ratio"),
        E.round_ratio((F.lit(107563) - F.lit(102430)) * 100, F.lit(102430), 2).alias("spread"),
        E.round_ratio(F.lit(136108), F.lit(72926), 3).alias("active_ratio"),
    ).collect()[0]
    assert (row.ratio, row.spread, row.active_ratio) == (1.515, 5.01, 1.866)


def test_half_way_shares_round_up(spark):
    # 23 of 160 is exactly 14.375 and 1 of 8 is 12.5; double arithmetic gives 14.37 for the first.
    got, _ = shares(spark, [23, 137])
    assert got == [14.38, 85.63]
    row = spark.range(1).select(E.percent(F.lit(1), F.lit(8), 0).alias("p")).collect()[0]
    assert row.p == 13.0
