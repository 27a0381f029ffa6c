"""Exact percentiles that scale with the table, not with the size of one task.

Spark's exact ``percentile``/``median`` aggregates keep every distinct value of
a group in one aggregation buffer.  That suits measurements with few distinct
values, such as rooms, areas or durations (``FEW_VALUES``), so those use the
built-in aggregates.  All other columns are ranked in two passes over the input:

1. The report's own aggregation also builds, per column and group, the exact
   count ``n`` of non-NULL values and a bounded-memory quantile sketch
   (``percentile_approx``).  The sketch gives every requested percentile a
   window of values a few sketch errors wide around its target rank.
2. One more aggregation counts the distinct values inside the windows, about
   ``6 / accuracy * n`` of them, and how many values lie between the windows'
   lower ends.  Running sums over these counts find the values at the target
   ranks.  Each window is cut into ``SLICES`` ranges that are summed on their
   own, so no task holds a large group whole.

Should a window miss its target rank, the second pass runs again with windows
that span all values, so the answer is exact in every case.

Definitions (matching SQL's ``percentile_disc`` / ``percentile_cont``):

* discrete ``p``: the ``ceil(p*n)``-th smallest non-NULL value (at least the 1st);
* continuous ``p``: linear interpolation at zero-based position ``p*(n-1)``.

Ranks are computed with decimal arithmetic, so ``ceil(0.99*100)`` is 99.

Nothing is cached: each pass reads the input again, pruned to the few columns
it needs.  A call that ranks a column runs both passes; the DataFrame it
returns reads their small results from the checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.operators.checkpoints import materialize

# Measurements with few distinct values however large the table is: counts, floors, and areas and
# durations, which are recorded in tenths of a square metre and half days.
FEW_VALUES = frozenset({"rooms", "balcony", "floor", "floors_total", "ceiling_height", "total_area", "days_exposition"})

SLICES = 64

# The most groups whose windows are broadcast to the input; more are joined by key.
BROADCAST_GROUPS = 10_000

_C = "__pct_column"
_V = "__pct_value"
_W = "__pct_windows"
_S = "__pct_name"
_K = "__pct_count"


@dataclass(frozen=True)
class Percentile:
    """One requested percentile: ``column`` at probability ``p``, 'cont' or 'disc'."""

    column: str
    p: float
    kind: str = "cont"

    def __post_init__(self):
        if self.kind not in ("cont", "disc"):
            raise ValueError(f"kind must be 'cont' or 'disc', not {self.kind!r}")
        if not 0 <= self.p <= 1:
            raise ValueError(f"p must lie in [0, 1], not {self.p}")


def median(column: str) -> Percentile:
    return Percentile(column, 0.5, "cont")


def join_on_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (NULL is a group of its own).

    The right side's key columns are dropped from the result.
    """
    keys = list(keys)
    renamed = {k: f"__join_{i}_{k}" for i, k in enumerate(keys)}
    right = right.select(
        *[F.col(k).alias(renamed[k]) for k in keys], *[c for c in right.columns if c not in keys]
    )
    condition = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(renamed[k]))
        condition = term if condition is None else condition & term
    if condition is None:
        condition = F.lit(True)
    return left.join(right, condition, how).drop(*renamed.values())


def exact_percentiles(df: DataFrame, specs: dict[str, Percentile], by=(), accuracy: int = 10000) -> DataFrame:
    """Exact percentiles of one or more columns per group.

    Returns the ``by`` columns and one column per entry of ``specs``, with one
    row per group that has a non-NULL value in at least one requested column.
    A percentile whose column has no value in a group is NULL; groups with no
    value at all are absent, so left-join the result onto the group list.
    NULL group keys form a group.
    """
    columns = sorted({s.column for s in specs.values()})
    present = df.where(F.coalesce(*[F.col(c).cast("double") for c in columns]).isNotNull()) if columns else df
    rows = F.count(F.lit(1)).alias("__pct_rows")
    result = aggregate_with_percentiles(present, by, [rows], specs, accuracy)
    return result.where(F.col("__pct_rows") > 0).drop("__pct_rows")


def aggregate_with_percentiles(
    df: DataFrame, by, aggregates: list[Column], specs: dict[str, Percentile], accuracy: int = 10000
) -> DataFrame:
    """``df.groupBy(*by).agg(*aggregates)`` plus one exact percentile column per spec.

    With no ``by`` the result is one row, as for any global aggregate.  The
    result is lazy when all percentiles are of ``FEW_VALUES`` columns.
    """
    if not specs:
        raise ValueError("no percentile requested")
    by = list(by)
    ranked = {name: s for name, s in specs.items() if s.column not in FEW_VALUES}
    few = [_builtin(s).alias(name) for name, s in specs.items() if name not in ranked]
    columns = sorted({s.column for s in ranked.values()})
    sketches = [_sketch(ranked, column, accuracy).alias(f"__pct_sketch{i}") for i, column in enumerate(columns)]
    summary = df.groupBy(*by).agg(*aggregates, *few, *sketches)
    if not ranked:
        return summary
    summary = materialize(summary)
    for whole_range in (False, True):
        windows = _windows(summary, ranked, by, columns, accuracy, whole_range)
        if not by or summary.count() <= BROADCAST_GROUPS:
            windows = F.broadcast(windows)
        found = materialize(_values_at_ranks(_counts(df, windows, by, columns), windows, by))
        if found.where("x1 IS NULL OR x2 IS NULL").isEmpty():
            break
    exact = F.when(F.col("x1") == F.col("x2"), F.col("x1")).otherwise((1 - F.col("part")) * F.col("x1") + F.col("part") * F.col("x2"))
    values = found.groupBy(*by).agg(*[F.max(F.when(F.col(_S) == name, exact)).alias(name) for name in ranked])
    measures = summary.drop(*[f"__pct_sketch{i}" for i in range(len(columns))])
    return join_on_keys(measures, values, by, "left")


def _builtin(spec: Percentile) -> Column:
    if spec.kind == "cont":
        return F.percentile(F.col(spec.column).cast("double"), F.lit(spec.p))
    return F.expr(f"percentile_disc({spec.p!r}) WITHIN GROUP (ORDER BY CAST(`{spec.column}` AS DOUBLE))")


def _bracket(p: float, accuracy: int) -> tuple[float, float]:
    """The sketch probabilities between which the value at ``p`` lies."""
    return max(0.0, p - 3 / accuracy), min(1.0, p + 3 / accuracy)


def _sketch_probabilities(specs: dict[str, Percentile], column: str, accuracy: int) -> list[float]:
    return sorted({q for s in specs.values() if s.column == column for q in _bracket(s.p, accuracy)})


def _sketch(specs: dict[str, Percentile], column: str, accuracy: int) -> Column:
    """Count, range and approximate quantiles of a column's non-NULL values."""
    value = F.col(column).cast("double")
    quantiles = F.percentile_approx(value, _sketch_probabilities(specs, column, accuracy), accuracy)
    return F.struct(
        F.count(value).alias("n"), F.min(value).alias("lowest"), F.max(value).alias("highest"), quantiles.alias("quantiles")
    )


def _windows(
    summary: DataFrame, specs: dict[str, Percentile], by: list[str], columns: list[str], accuracy: int, whole_range: bool
) -> DataFrame:
    """One row per group and column with values: an array of the percentiles' value windows and target ranks."""
    per_column = []
    for i, column in enumerate(columns):
        sketch, known = F.col(f"__pct_sketch{i}"), _sketch_probabilities(specs, column, accuracy)
        windows = []
        for name, s in specs.items():
            if s.column != column:
                continue
            low, high = (F.get(sketch["quantiles"], F.lit(known.index(q))) for q in _bracket(s.p, accuracy))
            if whole_range:
                low, high = sketch["lowest"], sketch["highest"]
            p = F.lit(Decimal(repr(s.p)))
            if s.kind == "cont":
                position = p * (sketch["n"] - 1)
                ranks = F.floor(position) + 1, F.ceil(position) + 1, position - F.floor(position)
            else:
                rank = F.greatest(F.ceil(p * sketch["n"]), F.lit(1))
                ranks = rank, rank, F.lit(0)
            r1, r2, part = (rank.cast(kind) for rank, kind in zip(ranks, ("long", "long", "double")))
            windows.append(
                F.struct(F.lit(name).alias(_S), low.alias("low"), high.alias("high"), r1.alias("r1"), r2.alias("r2"), part.alias("part"))
            )
        per_column.append(F.struct(F.lit(column).alias(_C), sketch["n"].alias("n"), F.array(*windows).alias(_W)))
    return summary.select(*by, F.inline(F.array(*per_column))).where("n > 0").drop("n")


def _counts(df: DataFrame, windows: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """How often each value inside a window occurs, and how many values lie above the lower ends of how many windows.

    Rows of the second kind have no window name; their value is that number of windows.
    """
    pairs = [F.struct(F.lit(c).alias(_C), F.col(c).cast("double").alias(_V)) for c in columns]
    values = df.select(*by, F.inline(F.array(*pairs))).where(F.col(_V).isNotNull())
    value = F.col(_V)
    inside = F.filter(_W, lambda w: (w["low"] <= value) & (value <= w["high"]))
    inside = F.transform(inside, lambda w: F.struct(w[_S].alias(_S), value.alias("value")))
    passed = F.size(F.filter(_W, lambda w: w["low"] <= value)).cast("double")
    position = F.array(F.struct(F.lit(None).cast("string").alias(_S), passed.alias("value")))
    placed = join_on_keys(values, windows, [*by, _C]).select(*by, _C, F.inline(F.concat(position, inside)))
    return materialize(placed.groupBy(*by, _C, _S, "value").agg(F.count(F.lit(1)).alias(_K)))


def _values_at_ranks(counts: DataFrame, windows: DataFrame, by: list[str]) -> DataFrame:
    """Per group and percentile, the values ``x1`` and ``x2`` at its ranks; NULL where its window misses them."""
    group = [*by, _S]
    lower = F.size(F.filter(_W, lambda w: w["low"] < F.col("low")))
    targets = windows.select(*by, _C, _W, F.inline(_W)).select(*by, _C, F.col(_S).alias("target"), "low", "high", "r1", "r2", "part", lower.alias("lower"))
    width = F.col("high") - F.col("low")
    piece = F.least(F.floor((F.col("value") - F.col("low")) / width * SLICES), F.lit(SLICES - 1))
    piece = F.when((width > 0) & (width < float("inf")), piece).otherwise(0)
    below = F.col(_S).isNull()
    rows = (
        join_on_keys(counts, targets, [*by, _C])
        .where((F.col(_S) == F.col("target")) | (below & (F.col("value") <= F.col("lower"))))
        .select(
            *by,
            F.col("target").alias(_S),
            *["r1", "r2", "part", _K],
            F.when(below, -1).otherwise(piece).alias("slice"),
            F.when(~below, F.col("value")).alias("value"),
        )
    )
    earlier = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*group, "slice").agg(F.sum(_K).alias("total"))
    offsets = totals.select(*group, "slice", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    so_far = Window.partitionBy(*group, "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    rows = join_on_keys(rows.withColumn("reached", F.sum(_K).over(so_far)), offsets, [*group, "slice"])
    last = F.col("offset") + F.col("reached")
    at = lambda rank: F.max(F.when((last - F.col(_K) < F.col(rank)) & (F.col(rank) <= last), F.col("value")))
    return rows.groupBy(*group, "part").agg(at("r1").alias("x1"), at("r2").alias("x2"))


def approx_percentiles(
    df: DataFrame, column: str, probabilities, by=(), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles per group from one bounded-memory sketch per group.

    The value returned for ``q`` has a rank within ``n / accuracy`` of
    ``q * n``.  Returns ``by``, ``q`` and ``value``, one row per group and ``q``.
    """
    probabilities = [float(q) for q in probabilities]
    sketch = (
        df.where(F.col(column).isNotNull())
        .groupBy(*by)
        .agg(F.percentile_approx(F.col(column).cast("double"), probabilities, accuracy).alias("__values"))
    )
    qs = F.array(*[F.lit(q) for q in probabilities])
    exploded = sketch.select(*by, F.posexplode("__values").alias("__pos", "value"))
    return exploded.select(*by, F.get(qs, F.col("__pos")).alias("q"), "value")
