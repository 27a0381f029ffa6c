"""Spelling variants: words one edit apart, and the commoner form that each stands for.

Two words whose longer one has ``m`` letters are one inserted, deleted or replaced letter
apart exactly if their common prefix and common suffix together have at least ``m - 1``
letters.  Then they share the first half or the last half of those letters, so words meet in
tiles by such halves.  Inside a tile, padded matrices of code points compare all words
with all others at once.  Tiles of more than ``BLOCK`` words are cut into blocks, and
each pair of blocks is a tile of its own.

A tile sums up its findings per word, so no pairs leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm.common import broadcast_if_small, lower_ascii
from listing_analytics.operators.checkpoints import materialize

BLOCK = 500
ROWS_PER_TASK = 50_000
CELLS = 4_000_000
WORD = "[A-Za-zÀ-ÿ]+"


def count_words(documents: DataFrame, *, min_chars: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """The words (runs of Latin letters, A-Z in lower case) of all texts, with their number ``n``.

    Words with fewer than ``min_chars`` letters or ``min_count`` occurrences are left out.  A null
    text has no words.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0))
    words = documents.select(F.explode(F.filter(runs, lambda run: F.char_length(run) >= min_chars)).alias("word"))
    return words.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(words: DataFrame) -> DataFrame:
    """For each of the distinct ``word``s with their counts ``n``, the commoner word that it is a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  ``n_near`` counts the
    words one edit away.  ``form`` is the commonest of them (of equal ones the first in code point
    order) if it is at least twice as common, else null; ``root`` is where the forms lead.
    Null words are left out.
    """
    words = materialize(words.select("word", "n").where("word IS NOT NULL"))
    near = _near_words(words).groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    best_n = -F.col("best.rarity")
    is_form = best_n >= 2 * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, best_n).alias("form_n"),
    )
    found = materialize(found)
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(found: DataFrame) -> DataFrame:
    """(``word``, ``root``) of the words with a form.

    Counts double from form to form, so the paths are short; each round halves what is left of them.
    """
    links = materialize(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        links = joined.select("word", "root")
        if joined.where("next IS NOT NULL").isEmpty():
            return links


def _near_words(words: DataFrame) -> DataFrame:
    """Per word and tile with findings: the number of words one edit away, and the best of them."""
    length = F.char_length("word")
    placed = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longest"))
    placed = placed.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    half = F.floor((F.col("longest") - 1) / 2).cast("int")
    part = F.when(F.col("side") == 0, F.substring(F.col("word"), F.lit(1), half)).otherwise(F.right("word", F.col("longest") - 1 - half))
    placed = placed.withColumn("tile", F.xxhash64("longest", "side", part))
    large = placed.groupBy("tile").count().where(F.col("count") > BLOCK)
    large = broadcast_if_small(materialize(large.select("tile", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))))
    placed = placed.join(large, "tile", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.withColumn("tile", F.xxhash64("tile", F.least("block", "other"), F.greatest("block", "other")))
    placed = placed.select("word", "n", "longest", "side", "tile", "block", (F.col("block") == F.col("other")).alias("own"))
    tasks = words.count() * 4 // ROWS_PER_TASK + 1
    grouped = placed.groupBy(F.pmod("tile", F.lit(tasks)).alias("task"))
    return grouped.applyInPandas(_compare_tiles, "word string, near long, best struct<rarity: long, word: string>")


def _compare_tiles(rows: pd.DataFrame) -> pd.DataFrame:
    found = []
    for (longest, side), part in rows.groupby(["longest", "side"], sort=False):
        size = part.groupby("tile")["tile"].transform("size")
        part = part[size > 1]
        if len(part):
            # In this order, the best near word is the first one.
            part = part.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
            near, best = _compare(part, int(longest), int(side))
            hit = np.flatnonzero(near)
            found.append(pd.DataFrame({
                "word": part["word"].to_numpy()[hit],
                "near": near[hit],
                "best": [{"rarity": -int(n), "word": w} for n, w in zip(part["n"].to_numpy()[best[hit]], part["word"].to_numpy()[best[hit]])],
            }))
    return pd.concat(found) if found else pd.DataFrame({"word": [], "near": [], "best": []})


def _compare(part: pd.DataFrame, longest: int, side: int) -> tuple[np.ndarray, np.ndarray]:
    """How many words of its tile each row's word is one edit from, and the row of the first of them."""
    starts = np.array(part["word"].tolist(), f"U{longest}").view(np.uint32).reshape(len(part), longest)
    ends = np.where(starts[:, -1:] == 0, np.roll(starts, 1, axis=1), starts)[:, ::-1]
    near, best = np.zeros(len(part), np.int64), np.full(len(part), len(part))
    block, own = part["block"].to_numpy(), part["own"].to_numpy()
    members = list(part.groupby("tile", sort=False).indices.values())
    sizes = np.array([len(rows) for rows in members])
    widths = 2 ** np.ceil(np.log2(sizes)).astype(int)
    for width in np.unique(widths):  # tiles of similar size are compared together
        chosen = np.flatnonzero(widths == width)
        together = max(1, CELLS // int(width) ** 2)
        for k in range(0, len(chosen), together):
            tiles = [members[i] for i in chosen[k : k + together]]
            rows = np.full((len(tiles), width), -1)
            for i, tile in enumerate(tiles):
                rows[i, : len(tile)] = tile
            pair = (rows[:, :, None] >= 0) & (rows[:, None, :] >= 0) & ~np.eye(width, dtype=bool)
            # Two blocks meet here only for pairs across them.
            pair &= own[rows][:, :, None] | (block[rows][:, :, None] != block[rows][:, None, :])
            prefix, suffix = _common(starts[rows], pair), _common(ends[rows], pair)
            half = (longest - 1) // 2
            pair &= (prefix + suffix >= longest - 1) & ((prefix >= half) == (side == 0))
            real = rows >= 0
            near[rows[real]] = pair.sum(axis=2)[real]
            best[rows[real]] = np.where(pair, rows[:, None, :], len(part)).min(axis=2)[real]
    return near, best


def _common(letters: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """The number of equal letters from the start, for each pair of rows of each tile."""
    alive, equal = pair.copy(), np.zeros(pair.shape, np.int32)
    for column in range(letters.shape[2]):
        alive &= letters[:, :, None, column] == letters[:, None, :, column]
        if not alive.any():
            break
        equal += alive
    return equal
