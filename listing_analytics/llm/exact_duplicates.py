"""Exact duplicates: documents whose texts are equal apart from white space.

Every input partition first reduces its rows to a run: one entry per digest,
sorted by digest.  Runs are then merged ``FAN_IN`` at a time in rounds, each
keeping the best document per digest, until one run is left.  A text copied
into a third of all rows thus reaches the last merge as a handful of entries,
not as millions of rows.  All steps are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.operators.checkpoints import materialize

FAN_IN = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the document that stands for its text.

    Of equal texts the row with the most code points stays, then the one with
    the smallest id (a null id comes last), then the first one read; so exactly
    one row per text is ``kept``, repeated ids included.  A null text counts as
    empty.  Returns (``id_col``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``), one row per input row; other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), F.length(text).alias("n_chars"), *_digests(text))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    best = F.struct((-F.col("n_chars")).alias("chars"), F.col("id").isNull().alias("no_id"), "id", "row")
    # The upper bits of the row number are the number of the partition that read the row.
    runs = rows.select("text_sha256", "check", F.shiftright("row", 33).alias("run"), best.alias("best"), F.lit(1).alias("size"))
    last_run = runs.agg(F.max("run")).first()[0] or 0
    while last_run:
        runs = _merged(runs.withColumn("run", F.floor(F.col("run") / FAN_IN)), "run")
        last_run //= FAN_IN
    # Both sides of the join are stored, so that Spark can split the rows of a text with very many copies.
    groups = materialize(_merged(runs))
    return rows.join(groups, ["text_sha256", "check"]).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` that ``exact_duplicates`` keeps, one per text, with all their columns."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = lambda id_, digest: F.sha2(F.concat_ws(":", digest, F.hex(F.xxhash64(id_)), id_.cast("string")), 256)
    kept = exact_duplicates(documents, id_col=id_col, text_col=text_col).where("kept")
    kept = kept.select(key(F.col(id_col), F.col("text_sha256")).alias("__row_key"))
    keyed = documents.withColumn("__row_key", key(F.col(id_col), _digests(text)[0]))
    # Rows that repeat both id and text share a key, of which one row stays; the longest such text wins.
    columns = [F.col(f"`{name}`") for name in documents.columns]
    longest = F.max_by(F.struct(*columns), F.length(text)).alias("__row")
    return keyed.join(kept, "__row_key", "left_semi").groupBy("__row_key").agg(longest).select("__row.*")


def _digests(text: Column) -> list[Column]:
    """SHA-256 of the text without white space, and a second hash that confirms equal digests."""
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    return [F.sha2(bare, 256).alias("text_sha256"), F.xxhash64(bare).alias("check")]


def _merged(runs: DataFrame, *run: str) -> DataFrame:
    """One entry per digest of each run: the best document and the number of rows."""
    return runs.groupBy("text_sha256", "check", *run).agg(F.min("best").alias("best"), F.sum("size").alias("size"))
