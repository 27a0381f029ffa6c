"""Spearman's rank correlation of several columns with one other, per group.

Equal values share the mean of their ranks.  Ranking needs every value's place
among all values of its group, which one sort per group would put into one
task.  Instead, equal pairs of values are counted first; the counted pairs of a
group are then cut into ``SLICES`` ranges of values that are ranked on their
own and start from the number of values in the ranges below.  The other column
is expected to have few distinct values (durations, for one), so its ranks come
from its value counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.operators.checkpoints import materialize
from listing_analytics.operators.percentiles import join_on_keys

SLICES = 64


def rank_correlations(df: DataFrame, columns: list[str], other: str, by: list[str]) -> DataFrame:
    """One row per group and column: ``attribute``, ``row_count`` and ``rank_correlation`` with ``other``.

    Only rows where both values are present count; each column is ranked among
    its own rows.  The correlation is NULL with fewer than two rows or when either side
    has a single distinct value.  Every group of ``df`` has a row for every column.
    """
    values = [F.struct(F.lit(c).alias("attribute"), F.col(c).cast("double").alias("x")) for c in columns]
    keys = [*by, "attribute"]
    pairs = df.select(*by, F.col(other).cast("double").alias("y"), F.inline(F.array(*values)))
    pairs = materialize(pairs.groupBy(*keys, "x", "y").agg(F.count(F.lit(1)).alias("n")))
    present = pairs.where("x IS NOT NULL AND y IS NOT NULL")

    cuts = present.groupBy(*keys).agg(
        F.percentile_approx("x", [i / SLICES for i in range(1, SLICES)], 1000).alias("cuts"), F.sum("n").alias("total")
    )
    cuts = materialize(cuts)
    slice_ = F.size(F.filter("cuts", lambda cut: cut < F.col("x")))
    present = join_on_keys(present, cuts, keys).withColumn("slice", slice_).drop("cuts")
    lower_slices = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = present.groupBy(*keys, "slice").agg(F.sum("n").alias("size"))
    slices = slices.select(*keys, "slice", F.coalesce(F.sum("size").over(lower_slices), F.lit(0)).alias("below"))
    ranked = join_on_keys(present, slices, [*keys, "slice"])

    middle = (F.col("total") + 1) / 2
    up_to = F.sum("n").over(Window.partitionBy(*keys, "slice").orderBy("x"))
    equal = F.sum("n").over(Window.partitionBy(*keys, "slice", "x"))
    # Ranks from the middle, so that sums stay small beside their differences.
    ranked = ranked.withColumn("rx", F.col("below") + up_to - (equal - 1) / 2 - middle)
    per_y = ranked.groupBy(*keys, "total", "y").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("rx")).alias("x"), F.sum(F.col("n") * F.col("rx") * F.col("rx")).alias("xx")
    )
    ry = F.sum("n").over(Window.partitionBy(*keys).orderBy("y")) - (F.col("n") - 1) / 2 - middle
    sums = (
        per_y.withColumn("ry", ry)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("row_count"),
            F.sum(F.col("x") * F.col("ry")).alias("xy"),
            F.sum("xx").alias("xx"),
            F.sum(F.col("n") * F.col("ry") * F.col("ry")).alias("yy"),
        )
    )
    correlation = F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy"))
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    sums = sums.select(*keys, "row_count", F.when(F.col("xx") * F.col("yy") > 0, correlation).alias("rank_correlation"))
    return join_on_keys(pairs.select(*keys).distinct(), sums, keys, "left").fillna(0, ["row_count"])
