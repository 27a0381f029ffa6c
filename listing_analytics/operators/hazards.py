"""Proportional-hazards regression: what speeds up or slows down an event, all else equal.

The partial likelihood (equal times share their risk set) is maximised by
Newton's method.  Each step is one aggregation of the rows to one row per
distinct time, running sums over those, and one row per group for the driver,
which solves the small linear system.  Times are expected to have few distinct
values, as durations in days do; the number of rows doesn't matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.operators.checkpoints import materialize

MAX_STEPS = 40
TOLERANCE = 1e-9
# Below this information per event (of factors scaled to unit spread) the maximum isn't a single finite point.
LEAST_INFORMATION = 1e-8


def hazard_ratios(df: DataFrame, time: str, event: str, factors: list[str], by: str) -> DataFrame:
    """One row per group and factor: ``factor``, ``hazard_ratio`` and ``std_error`` of its logarithm.

    ``event`` is true where the row's time ended with the event, false where the row
    was still waiting then.  A ratio above 1 means that the event comes sooner.  Both
    results are NULL for a group whose likelihood has no single finite maximum, such as
    one with a constant factor.  Rows with a NULL in any of the columns are not expected;
    groups must be few, as each has one row on the driver.
    """
    spread = df.groupBy(by).agg(*[f(c).alias(f"{kind}_{c}") for c in factors for kind, f in (("mean", F.avg), ("sd", F.stddev_pop))])
    spread = {row[by]: row for row in spread.collect()}
    scale = {g: np.array([row[f"sd_{c}"] for c in factors]) for g, row in spread.items()}
    varied = {g: all(row[f"sd_{c}"] > 1e-12 * max(1.0, abs(row[f"mean_{c}"])) for c in factors) for g, row in spread.items()}
    searches = {g: _Search(len(factors)) for g in spread if varied[g]}
    if searches:
        session = df.sparkSession
        shape = session.createDataFrame(
            [(g, [float(spread[g][f"mean_{c}"]) for c in factors], scale[g].tolist()) for g in searches],
            f"{by} {df.schema[by].dataType.simpleString()}, mean array<double>, sd array<double>",
        )
        scaled = [((F.col(c) - F.get("mean", F.lit(i))) / F.get("sd", F.lit(i))).alias(f"x{i}") for i, c in enumerate(factors)]
        rows = df.join(F.broadcast(shape), by).select(by, F.col(time).alias("time"), F.col(event).alias("event"), *scaled)
        rows = materialize(rows)
        for _ in range(MAX_STEPS):
            running = {g: s for g, s in searches.items() if s.state is None}
            if not running:
                break
            for row in _likelihood(rows, by, {g: s.trial for g, s in running.items()}).collect():
                running[row[by]].advance(row)
    result = []
    for g in spread:
        search = searches.get(g)
        found = search is not None and search.state is not None and search.state is not False
        for i, c in enumerate(factors):
            ratio = float(np.exp(search.best[i] / scale[g][i])) if found else None
            result.append((g, c, ratio, float(search.state[i] / scale[g][i]) if found else None))
    schema = f"{by} {df.schema[by].dataType.simpleString()}, factor string, hazard_ratio double, std_error double"
    return df.sparkSession.createDataFrame(result, schema)


class _Search:
    """Newton's method for one group; ``state`` turns into the standard errors, or False without a maximum."""

    def __init__(self, factors: int):
        self.trial = self.best = np.zeros(factors)
        self.step, self.highest, self.state = np.zeros(factors), -np.inf, None

    def advance(self, row) -> None:
        size, value = len(self.trial), row["likelihood"]
        if value is None or not row["events"]:
            self.state = False
            return
        if not np.isfinite(value) or value < self.highest - 1e-9 * abs(self.highest):  # went too far
            self.step = self.step / 2
            self.trial = self.best + self.step
            return
        self.best, self.highest = self.trial, value
        gradient = np.array([row[f"g{i}"] for i in range(size)])
        information = np.array([[row[f"h{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)])
        if np.linalg.eigvalsh(information / row["events"]).min() < LEAST_INFORMATION:
            self.state = False
            return
        self.step = np.linalg.solve(information, gradient)
        self.trial = self.best + self.step
        if np.abs(self.step).max() < TOLERANCE:
            self.state = np.sqrt(np.diag(np.linalg.inv(information)))


def _likelihood(rows: DataFrame, by: str, coefficients: dict) -> DataFrame:
    """Per group, the logarithm of the partial likelihood with its first and negated second derivatives."""
    size = len(next(iter(coefficients.values())))
    schema = f"{by} {rows.schema[by].dataType.simpleString()}, b array<double>"
    given = rows.sparkSession.createDataFrame([(g, b.tolist()) for g, b in coefficients.items()], schema)
    x = [F.col(f"x{i}") for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    linear = sum(F.get("b", F.lit(i)) * x[i] for i in range(size))
    rows = rows.join(F.broadcast(given), by).withColumn("bx", linear).withColumn("risk", F.exp("bx"))
    of_events = lambda value: F.coalesce(F.sum(F.when(F.col("event"), value)), F.lit(0.0))
    at_risk = {"s": F.sum("risk")}
    at_risk |= {f"s{i}": F.sum(F.col("risk") * x[i]) for i in range(size)}
    at_risk |= {f"s{i}_{j}": F.sum(F.col("risk") * x[i] * x[j]) for i, j in pairs}
    times = rows.groupBy(by, "time").agg(
        F.count_if("event").alias("events"),
        of_events(F.col("bx")).alias("bx"),
        *[of_events(x[i]).alias(f"e{i}") for i in range(size)],
        *[value.alias(name) for name, value in at_risk.items()],
    )
    waiting = Window.partitionBy(by).orderBy(F.desc("time"))
    times = times.select(by, "events", "bx", *[f"e{i}" for i in range(size)], *[F.sum(name).over(waiting).alias(name) for name in at_risk])
    events, s = F.col("events"), F.col("s")
    mean = [F.col(f"s{i}") / s for i in range(size)]
    return times.where("events > 0").groupBy(by).agg(
        F.sum("events").alias("events"),
        F.sum(F.col("bx") - events * F.log(s)).alias("likelihood"),
        *[F.sum(F.col(f"e{i}") - events * mean[i]).alias(f"g{i}") for i in range(size)],
        *[F.sum(events * (F.col(f"s{i}_{j}") / s - mean[i] * mean[j])).alias(f"h{i}_{j}") for i, j in pairs],
    )
