"""Pairs of names that a few edits turn into each other, without comparing all pairs.

If ``k`` edits turn one name into another, at least one of the ``k + 1`` pieces that
the shorter name is cut into stands unchanged in the longer one, at most ``k``
places off.  Names meet only where they share such a piece; the edit distance then
decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_names(names: DataFrame, max_edits: int = 1) -> DataFrame:
    """Pairs (``shorter``, ``longer``, ``edits``) of different names at most ``max_edits`` edits apart.

    ``names`` has a column ``name``; repeats and NULLs don't matter.  An edit inserts,
    deletes or replaces one character.  Each pair comes once, names of equal length in
    code point order.
    """
    names = names.select("name").where("name IS NOT NULL").distinct().withColumn("length", F.length("name"))
    number, pieces = F.col("piece"), max_edits + 1

    def start(length, piece):  # of a piece, from 0; pieces differ by at most one character
        return F.floor(length * piece / pieces).cast("int")

    def part(begin, end):
        return F.substring(F.col("name"), begin + 1, end - begin)

    begin, end = start(F.col("length"), number), start(F.col("length"), number + 1)
    indexed = names.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))).select(
        F.col("name").alias("shorter"), "length", "piece", part(begin, end).alias("text")
    )
    lengths = F.sequence(F.greatest(F.col("length") - max_edits, F.lit(0)), F.col("length"))
    searched = (
        names.select("name", F.explode(lengths).alias("length"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("shift", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))))
        .where(begin + F.col("shift") >= 0)
        .select(F.col("name").alias("longer"), "length", "piece", part(begin + F.col("shift"), end + F.col("shift")).alias("text"))
        .distinct()
    )
    same_length = F.length("shorter") == F.length("longer")
    candidates = indexed.join(searched, ["length", "piece", "text"])
    candidates = candidates.where(~same_length | (F.col("shorter") < F.col("longer"))).select("shorter", "longer").distinct()
    edits = F.levenshtein("shorter", "longer").cast("long")
    return candidates.withColumn("edits", edits).where(F.col("edits").between(1, max_edits))
