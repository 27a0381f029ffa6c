"""Mixing sources to target weights.

Every source gets a number of words to contribute.  Its documents have fixed
random places between 0 and 2**60; those before a threshold are taken.  The
threshold is found from histograms: words per source and range of places, a
running sum that finds the range in which the target is reached, then a finer
histogram of that range alone.  Documents are never sorted, and a larger target
takes all that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.llm.common import broadcast_if_small
from listing_analytics.operators.checkpoints import materialize

WORD = r"[^\x20\x09-\x0D]+"
LEVELS, BITS = 5, 12


def mix_sources(
    documents: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most_copies: int = 2,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How many words of every document the mix takes.

    Sources in code point order, null last, have the ``weights`` in turn and
    share ``total_share`` times all words.  No source is asked for more than
    ``most_copies`` times its words; what it cannot give is shared among the
    others by weight.  A document is taken whole, up to ``most_copies`` times,
    and a source misses its target by at most half of one document (rows that
    repeat both id and text stand or fall together).

    Returns (``id_col``, ``size``, ``source_size``, ``target``, ``taken``,
    ``copies``), one row per input row.  A null text has size 0.
    """
    sized = materialize(_sized(documents, id_col, source_col, text_col).select(F.col(id_col).alias("id"), "__source", "__place", "__size"))
    plan = mixing_plan(sized, weights, total_share, most_copies)
    return _with_copies(sized, plan).select(
        F.col("id").alias(id_col),
        F.col("__size").alias("size"),
        F.col("__total").alias("source_size"),
        F.col("__target").alias("target"),
        (F.col("__size") * F.col("__copies")).alias("taken"),
        F.col("__copies").alias("copies"),
    )


def repeat_to_mix(
    documents: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most_copies: int = 2,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``documents`` as the mix takes them: left out, once or repeated, with all their columns."""
    sized = _sized(documents, id_col, source_col, text_col)
    plan = mixing_plan(materialize(sized.select("__source", "__place", "__size")), weights, total_share, most_copies)
    copies = _with_copies(sized, plan).withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))))
    return copies.select(*[F.col(f"`{name}`") for name in documents.columns])


def _sized(documents: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.withColumns(
        {
            # A letter before the name keeps a null source apart from any name, and joinable.
            "__source": F.coalesce(F.concat(F.lit("a"), F.col(source_col)), F.lit("b")),
            "__place": F.shiftrightunsigned(F.xxhash64(F.col(id_col), text), 64 - LEVELS * BITS),
            "__size": F.regexp_count(text, F.lit(WORD)).cast("long"),
        }
    )


def mixing_plan(sized: DataFrame, weights: Sequence[float], total_share: float, most_copies: int) -> DataFrame:
    """Per source: its words, its target, and the place below which documents get one copy more.

    ``sized`` has ``__source``, ``__place`` and ``__size``.  The windows without
    a partition run over one row per source.
    """
    sources = sized.groupBy("__source").agg(F.sum("__size").alias("__total"))
    rank = F.row_number().over(Window.orderBy("__source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((rank - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("__total") * most_copies)
    # Fill sources in the order in which they reach their limit: the highest share per weight is the final one.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "__source")
    spent = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("__total").over(Window.partitionBy()) * F.lit(float(total_share))
    sources = sources.withColumn("share", (budget - spent) / weights_left)
    target = F.least(F.col("most").cast("double"), F.max("share").over(Window.partitionBy()) * F.col("weight"))
    sources = sources.withColumn("__target", target)
    whole = F.when(F.col("__total") > 0, F.floor(F.col("__target") / F.col("__total"))).otherwise(0)
    sources = materialize(sources.select("__source", "__total", "__target", whole.alias("__whole")))

    edges = sources.select("__source", F.lit(0).cast("long").alias("low"), (F.col("__target") - F.col("__whole") * F.col("__total")).alias("left"))
    for level in range(1, LEVELS + 1):
        edges = materialize(_refined(sized, edges, (LEVELS - level) * BITS))
    # One place is left per source; its documents are taken if that comes closer to the target.
    threshold = F.col("low") + F.when(F.col("words") - F.col("left") < F.col("left"), 1).otherwise(0)
    # A source taken as often as allowed has no words left to find, and no document gets another copy.
    edges = edges.select("__source", threshold.alias("__found"))
    plan = sources.join(edges, "__source", "left").withColumn("__threshold", F.when(F.col("__whole") < most_copies, F.col("__found")))
    return materialize(plan.drop("__found"))


def _refined(sized: DataFrame, edges: DataFrame, shift: int) -> DataFrame:
    """The range of 2**``shift`` places, inside each source's last range, in which its words run out."""
    inside = (F.col("__place") >= F.col("low")) & (F.col("__place") < F.col("low") + F.lit(1 << (shift + BITS)))
    rows = sized.join(broadcast_if_small(edges.select("__source", "low", "left")), "__source").where(inside)
    start = F.shiftleft(F.shiftright("__place", shift), shift)
    histogram = rows.groupBy("__source", "left", start.alias("low")).agg(F.sum("__size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("__source").orderBy("low"))
    reached = histogram.withColumn("so_far", so_far).where(F.col("so_far") > F.col("left"))
    first = reached.groupBy("__source").agg(F.min_by(F.struct("low", "words", "so_far", "left"), "low").alias("r"))
    return first.select("__source", "r.low", (F.col("r.left") - F.col("r.so_far") + F.col("r.words")).alias("left"), "r.words")


def _with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    extra: Column = F.when(F.col("__place") < F.col("__threshold"), 1).otherwise(0)
    return sized.join(broadcast_if_small(plan), "__source").withColumn("__copies", (F.col("__whole") + extra).cast("long"))
