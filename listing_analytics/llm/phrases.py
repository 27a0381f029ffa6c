"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

All phrases of frequent words are counted exactly, in counting quotient filters.  A phrase is
packed as the ids of its words, and an invertible permutation spreads the packed phrases
evenly.  The upper half of a permuted phrase is its quotient, which places it in the filter; the lower
half is kept as its full remainder, so nothing is lost and phrases can be read back.
Every task counts its documents into filters of sorted slots; the slots of one
range of quotients are then merged across tasks.

A phrase can only be frequent if its words are, so only frequent words get an id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.llm.common import broadcast_if_small, lower_ascii
from listing_analytics.operators.checkpoints import materialize

#: The most frequent words whose hashes and ids (12 bytes each) are sent to every task; with more, words are joined to their ids.
BROADCAST_WORDS = 20_000_000
ID_BUCKETS = 256
SLICE = 500_000
SLOTS_PER_FILTER = 4_000_000
SLOTS_PER_MERGE = 1_000_000
SALTS = 64
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class QuotientFilter:
    """Counters of permuted phrases, sorted by quotient and remainder."""

    quotients: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray | None = None) -> QuotientFilter:
        """Counts equal phrases, which may come in any order and with counts of their own."""
        order = np.lexsort((remainders, quotients))
        quotients, remainders = quotients[order], remainders[order]
        new = np.ones(len(order), bool)
        new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
        first = np.flatnonzero(new)
        if counts is None:
            counts = np.diff(np.r_[first, len(order)])
        elif len(first):
            counts = np.add.reduceat(counts[order], first)
        return cls(quotients[first], remainders[first], counts.astype(np.uint64))

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        columns = [np.concatenate([getattr(f, name) for f in filters]) for name in ("quotients", "remainders", "counts")]
        return cls.of(*columns)

    def __len__(self) -> int:
        return len(self.counts)

    def pieces(self, bits: int, ranges: int):
        """The filter in ``ranges`` equal ranges of quotients: the number of each range that is not empty, and its slots as bytes."""
        bounds = np.searchsorted(self.quotients, [np.uint64((i << bits) // ranges) for i in range(1, ranges)])
        bounds = np.r_[0, bounds, len(self)]
        for number in np.flatnonzero(np.diff(bounds)):
            slots = slice(bounds[number], bounds[number + 1])
            gaps = np.diff(self.quotients[slots], prepend=np.uint64(0))
            yield int(number), b"".join(_packed(column) for column in (gaps, self.remainders[slots], self.counts[slots]))

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        columns, start = [], 0
        for _ in range(3):
            size, width = np.frombuffer(data, np.uint64, 2, start).tolist()
            planes = np.frombuffer(data, np.uint8, size * width, start + 16).reshape(width, size)
            column = np.zeros((size, 8), np.uint8)
            column[:, :width] = planes.T
            columns.append(column.view(np.uint64).ravel())
            start += 16 + size * width
        return cls(np.cumsum(columns[0], dtype=np.uint64), *columns[1:])


def _packed(column: np.ndarray) -> bytes:
    """Unsigned numbers as their count, the bytes that the largest needs, and those bytes, lowest first for all numbers."""
    width = (int(column.max()).bit_length() + 7) // 8
    planes = np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8)[:, :width].T
    return np.array([len(column), width], np.uint64).tobytes() + planes.tobytes()


def _mixed(x: np.ndarray, bits: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * MIX
    return (x ^ (x >> np.uint64(32))) & np.uint64((1 << bits) - 1)


def permute(upper: np.ndarray, lower: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """An invertible permutation of numbers given as two halves of ``bits`` bits."""
    upper = upper ^ _mixed(lower, bits)
    lower = lower ^ _mixed(upper, bits)
    return upper ^ _mixed(lower, bits), lower


def unpermute(upper: np.ndarray, lower: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    upper = upper ^ _mixed(lower, bits)
    lower = lower ^ _mixed(upper, bits)
    return upper ^ _mixed(lower, bits), lower


def count_phrases(ids, word_bits: int, ranges: int):
    """Counts the phrases of two to four words in arrays of word ids, where 0 separates; yields pieces of filters."""
    bits, filters, shift = 2 * word_bits, [], np.uint64(word_bits)
    for words in ids:
        words = np.r_[words, np.zeros(3, np.uint64)].astype(np.uint64)
        for k in range(0, len(words) - 3, SLICE):
            end = min(k + SLICE, len(words) - 3)
            a, b, c, d = (words[k + i : end + i] for i in range(4))
            two = (a > 0) & (b > 0)
            three = two & (c > 0)
            four = three & (d > 0)
            upper, with_c = (a << shift) | b, c << shift
            upper = np.concatenate([upper[two], upper[three], upper[four]])
            lower = np.concatenate([np.zeros(two.sum(), np.uint64), with_c[three], (with_c | d)[four]])
            filters.append(QuotientFilter.of(*permute(upper, lower, bits)))
            if sum(map(len, filters)) > SLOTS_PER_FILTER:
                filters = [QuotientFilter.merged(filters)]
                if len(filters[0]) > SLOTS_PER_FILTER / 2:
                    yield from filters.pop().pieces(bits, ranges)
    if filters:
        yield from QuotientFilter.merged(filters).pieces(bits, ranges)


def collocations(
    documents: DataFrame, *, min_count: int = 30, top: int = 2000, covered: int = 80, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts have A-Z lower-cased, are divided at punctuation and line breaks, and then into words at
    spaces.  ``a`` counts the phrase.  It is cut in two where its score ``2000000 * a / (l + r)``,
    rounded down, is lowest (of equal ones at the first place); ``l`` and ``r`` count the two parts.
    ``n`` counts all words of the language.  Phrases that stand inside a longer frequent one at
    least ``covered`` percent of the time are left out.  A null language is ``und``, a null text empty.
    """
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # A full stop of its own marks each end of a piece; no word can be one.
    words = F.split(F.concat(F.regexp_replace("text", r"[.,;:!?\x0A-\x0D]+", " . "), F.lit(" .")), r"[\x20\x09]+", -1)
    exploded = texts.select("lang", F.explode(words).alias("word")).where("word NOT IN ('', '.')")
    counts = materialize(exploded.groupBy("lang", lower_ascii(F.col("word")).alias("word")).agg(F.count("*").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    bucket = F.pmod(F.xxhash64("lang", "word"), F.lit(ID_BUCKETS))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word")).cast("long")
    frequent = counts.where(F.col("n") >= min_count).withColumn("bucket", bucket)
    frequent = materialize(frequent.select("lang", "word", "n", (place * ID_BUCKETS + F.col("bucket")).alias("id")))

    coded = texts.select(F.transform(words, lambda word: F.xxhash64("lang", lower_ascii(word))).alias("hashes"))
    phrases = materialize(_frequent_phrases(coded, frequent, min_count))
    known = phrases.union(frequent.select(F.array("id"), "n"))
    scored = _scored(phrases, known).join(_inside_longer(phrases), "ids", "left")
    scored = scored.where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    return _first_of_each_language(scored, frequent, totals, top)


def _frequent_phrases(coded: DataFrame, frequent: DataFrame, min_count: int) -> DataFrame:
    """(``ids``, ``a``) of all phrases of two to four words that occur at least ``min_count`` times."""
    size = frequent.agg(F.count("*").alias("words"), F.max("id").alias("highest"), F.sum("n").alias("occurrences")).first()
    word_bits = max(int(size["highest"] or 1).bit_length(), 8)
    ranges = 3 * (size["occurrences"] or 0) // SLOTS_PER_MERGE + 1
    hashed = frequent.select(F.xxhash64("lang", "word").alias("hash"), "id")
    if size["words"] <= BROADCAST_WORDS:
        table = hashed.toArrow()
        order = np.argsort(table["hash"].to_numpy())
        lookup = coded.sparkSession.sparkContext.broadcast((table["hash"].to_numpy()[order], table["id"].to_numpy()[order].astype(np.uint32)))
        column = coded
    else:
        lookup, column = None, ids_by_join(coded, hashed)

    def ids_of(batch: pa.RecordBatch) -> np.ndarray:
        words = batch.column(0).flatten().to_numpy(zero_copy_only=False)
        if lookup is None:
            return words
        hashes, ids = lookup.value
        if not len(hashes):
            return np.zeros(len(words), np.uint64)
        place = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
        return np.where(hashes[place] == words, ids[place], 0)

    def count(batches):
        for number, slots in count_phrases(map(ids_of, batches), word_bits, ranges):
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([slots], pa.binary())], ["range", "slots"])

    def merge(table: pa.Table) -> pa.Table:
        whole = QuotientFilter.merged([QuotientFilter.from_bytes(slots.as_py()) for slots in table["slots"]])
        often = whole.counts >= min_count
        upper, lower = unpermute(whole.quotients[often], whole.remainders[often], 2 * word_bits)
        mask = np.uint64((1 << word_bits) - 1)
        ids = np.stack([upper >> np.uint64(word_bits), upper & mask, lower >> np.uint64(word_bits), lower & mask], axis=1).astype(np.int64)
        present = ids > 0
        offsets = np.r_[0, np.cumsum(present.sum(axis=1))].astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[present]))
        return pa.table({"ids": lists, "a": pa.array(whole.counts[often].astype(np.int64))})

    return column.mapInArrow(count, "range int, slots binary").groupBy("range").applyInArrow(merge, "ids array<long>, a long")


def ids_by_join(coded: DataFrame, hashed: DataFrame) -> DataFrame:
    """The word ids of each row of ``coded``, in order and 0 for other words, found by a join instead of a broadcast."""
    rows = materialize(coded.select(F.monotonically_increasing_id().alias("row"), "hashes"))
    words = rows.select("row", F.posexplode("hashes").alias("place", "hash")).join(hashed, "hash", "left")
    word = F.struct("place", F.coalesce("id", F.lit(0)).alias("id"))
    ordered = words.groupBy("row").agg(F.sort_array(F.collect_list(word)).alias("words"))
    return ordered.select(F.transform("words", lambda word: word["id"]).alias("ids"))


def _scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Each phrase with the counts ``l`` and ``r`` of its parts at the cut with the lowest ``score``."""
    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("ids", F.lit(1), F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, F.size("ids")).alias("right"))
    known = broadcast_if_small(materialize(known.toDF("part", "times")))
    cuts = cuts.join(known.toDF("left", "l"), "left").join(known.toDF("right", "r"), "right")
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    lowest = F.min(F.struct(score.cast("long").alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("ids", "a").agg(lowest).select("ids", "a", "cut.l", "cut.r", "cut.score")


def _inside_longer(phrases: DataFrame) -> DataFrame:
    """For the phrases inside longer ones, the count of the commonest of those."""
    size = F.size("ids")
    starts_and_sizes = [(start, length) for length in (2, 3) for start in range(1, 5 - length + 1)]
    parts = [F.when(start + length - 1 <= size, F.slice("ids", start, length)) for start, length in starts_and_sizes]
    parts = F.filter(F.array(*parts), lambda part: part.isNotNull() & (F.size(part) < size))
    return phrases.where(size > 2).select("a", F.explode(parts).alias("ids")).groupBy("ids").agg(F.max("a").alias("longer"))


def _first_of_each_language(scored: DataFrame, frequent: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The phrases in words, ranked; the ranking starts in ``SALTS`` parts per language, so no task sorts a whole one."""
    words = frequent.select("id", "lang", "word")
    first = words.select(F.col("id").alias("first"), "lang")
    rows = scored.withColumn("first", F.get("ids", F.lit(0))).join(first, "first").drop("first")
    best = [F.desc("score"), F.desc("a")]

    def leading(rows: DataFrame, keys: list[Column]) -> DataFrame:
        return rows.withColumn("place", F.rank().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("place") <= top)

    rows = leading(rows, [F.col("lang"), F.pmod(F.xxhash64("ids"), F.lit(SALTS))])
    rows = materialize(leading(rows, [F.col("lang")]))
    spelled = rows.select("ids", F.posexplode("ids").alias("place", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("ids").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    spelled = spelled.select("ids", F.array_join(F.transform("words", lambda w: w["word"]), " ").alias("phrase"))
    rows = rows.join(spelled, "ids").join(totals, "lang")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long")
    return rows.withColumn("rank", place).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
