"""Lines that many documents share: only the document with the largest id keeps them.

Documents are taken in batches from the largest ids down.  Sorted runs hold the
digests of the lines met so far, each with the document that keeps the line.  A new
batch is merge-anti-joined with the runs; what they don't hold yet is kept by
the batch and becomes a run of its own.  Whenever a level has ``FAN_IN`` runs they
are compacted into one run of the next level.

A line's key is the line without outer white space and with A-Z in lower case.  Keys are
compared by their 128-bit digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm.common import broadcast_if_small, compact, lower_ascii
from listing_analytics.operators.checkpoints import materialize

BATCHES = 8
FAN_IN = 4
WHITE_SPACE = " \t\n\x0b\f\r"


class LineRuns:
    """Sorted runs of (``digest``, ``keeper``) in levels; no digest is in two runs."""

    def __init__(self):
        self.levels: list[list[DataFrame]] = [[]]

    def all(self) -> DataFrame | None:
        """The content of all runs, or None if there are none."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return None
        content = runs[0]
        for run in runs[1:]:
            content = content.union(run)
        return content

    def add(self, batch: DataFrame) -> None:
        """Adds the lines of ``batch`` (``digest``, ``keeper``; one row per digest) that no run holds yet."""
        known = self.all()
        if known is not None:
            batch = batch.join(known.select("digest").hint("merge"), "digest", "left_anti")
        self.levels[0].append(compact(batch.sortWithinPartitions("digest")))
        level = 0
        while len(self.levels[level]) == FAN_IN:
            merged, self.levels[level] = self.levels[level], []
            content = merged[0]
            for run in merged[1:]:
                content = content.union(run)
            if level + 1 == len(self.levels):
                self.levels.append([])
            level += 1
            self.levels[level].append(compact(content.repartition("digest").sortWithinPartitions("digest")))


def drop_repeated_lines(
    documents: DataFrame, *, min_documents: int = 5, min_chars: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``documents``: ``id_col``, ``text`` without repeated lines, ``n_lines`` before and ``n_dropped``.

    Keys of at least ``min_chars`` characters that at least ``min_documents`` rows hold lose
    all their lines except in the row with the largest id among them, which keeps each of its own.
    A null text counts as empty, which is one empty line.  Rows with a null id count as the
    smallest; rows that share the largest id all keep their lines.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("content", F.xxhash64("text"))
    lines = F.split("text", "\n", -1)
    coded = materialize(rows.select("id", "content", F.transform(lines, lambda line: _digest(line, min_chars)).alias("digests")))

    long_lines = F.filter(F.array_distinct("digests"), lambda digest: digest.isNotNull())
    counts = coded.select(F.explode(long_lines).alias("digest")).groupBy("digest").count()
    repeated = broadcast_if_small(compact(counts.where(F.col("count") >= min_documents).select("digest")))
    found = coded.select("id", "content", F.posexplode("digests").alias("place", "digest")).where("digest IS NOT NULL")
    found = materialize(found.join(repeated, "digest"))

    shares = [i / BATCHES for i in range(1, BATCHES)]
    bounds = found.agg(F.percentile_approx("id", shares, 1000)).first()[0] or []
    bounds = sorted(set(bounds), reverse=True)
    runs = LineRuns()
    for upper, lower in zip([None, *bounds], [*bounds, None]):
        inside = F.lit(True) if upper is None else (F.col("id") < upper) | F.col("id").isNull()
        inside = inside if lower is None else inside & (F.col("id") >= lower)
        runs.add(found.where(inside).groupBy("digest").agg(F.max("id").alias("keeper")))

    keepers = broadcast_if_small(materialize(runs.all()))
    dropped = found.join(keepers, "digest").where(~F.col("id").eqNullSafe(F.col("keeper")))
    dropped = dropped.groupBy(F.col("id").alias("of"), F.col("content").alias("of_content")).agg(F.collect_set("place").alias("dropped"))
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("content") == F.col("of_content"))
    joined = rows.join(dropped, same, "left").withColumn("lines", lines)
    count = F.size("lines")
    kept = F.array_except(F.sequence(F.lit(0), count - 1), F.col("dropped"))
    kept = F.array_join(F.transform(kept, lambda place: F.get("lines", place)), "\n")
    return joined.select(
        F.col("id").alias(id_col),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
        count.cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _digest(line: Column, min_chars: int) -> Column:
    """The digest of a line's key, or null if the key is shorter than ``min_chars``."""
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(F.char_length(stripped) >= min_chars, F.unhex(F.md5(lower_ascii(stripped))))
