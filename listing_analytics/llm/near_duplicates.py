"""Near duplicates by weighted five-word shingles.

1. ProbMinHash: the shingles of a text, weighted by how often they occur, arrive
   in a Poisson process each; a register keeps the first arrival that falls on it,
   and a shingle stops once its next arrival is later than every register's.  Two
   texts agree in a register with the probability of their similarity (the
   probability Jaccard similarity, which is the usual one for unweighted sets).
2. Banding: texts that agree in all registers of a band meet in a bucket and are
   compared with the bucket's most central member first.  The most
   central one is that which meets the most texts over all bands: among copies with
   different edits, the one with the fewest.
3. Verification: the similarity of every such pair is computed exactly.
4. Members of a bucket that are still in different groups are compared with each
   other, since two of them can be similar though neither is similar to the central
   one.  Products of matrices of their shingles rule out most pairs (see
   ``similar_places``).  Every pair that meets in a bucket is thus decided.

Repeated texts are compared once, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm.common import compact, connected_components
from listing_analytics.operators.checkpoints import materialize

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
#: Members of a bucket that are compared with as many others at a time.
BLOCK = 500


def near_duplicates(
    documents: DataFrame, *, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of every document: all that a chain of similar texts connects.

    Returns (``id_col``, ``group_id``, ``group_size``, ``kept``), one row per
    input row; ``group_id`` is the smallest id in the group and its document is
    ``kept``.  Words are what white space separates.  A text of fewer than five
    words is one shingle, so it is similar only to equal words; texts without
    words (null, empty) form one group.  Rows that repeat an id get the group of
    their own text; a null id is smallest only in a group without other ids.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.xxhash64("text"))
    components = connected_components(similar_pairs(texts.select("content", "text"), similarity))
    members = texts.select("id", "content").join(components.withColumnRenamed("node", "content"), "content", "left")
    members = materialize(members.select("id", F.coalesce("component", "content").alias("component")))
    # Both sides of the join are stored, so that Spark can split the rows of a very large group.
    groups = materialize(members.groupBy("component").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size")))
    return members.join(groups, "component").select(
        F.col("id").alias(id_col), "group_id", "group_size", F.col("id").eqNullSafe(F.col("group_id")).alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, *, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``documents`` that ``near_duplicates`` keeps, one per group, with all their columns.

    Documents are told apart by id; rows that repeat an id stay or go together, and rows without an id stay.
    """
    dropped = near_duplicates(documents, similarity=similarity, id_col=id_col, text_col=text_col).where("not kept")
    dropped = dropped.select(F.col(id_col).alias("__dropped_id")).distinct()
    return documents.join(dropped, documents[id_col] == F.col("__dropped_id"), "left_anti")


def similar_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) of similar contents that connect each group; ``texts`` has ``content`` and ``text``."""
    signed = texts.mapInArrow(_signatures, "content long, bands array<long>")
    signed = materialize(signed.groupBy("content").agg(F.first("bands").alias("bands")))
    keys = signed.select("content", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    meetings = compact(keys.join(buckets, "key"))
    met = meetings.groupBy("content").agg(F.sum("members").alias("met"))
    candidates = materialize(texts.join(met, "content", "left_semi").groupBy("content").agg(F.first("text").alias("text")))

    members = compact(meetings.join(met, "content").select("key", "content", "met"))
    found = compact(_verified(_with_central(members), candidates, similarity))
    return found.union(_between_groups(members, found, candidates, similarity))


def _between_groups(members: DataFrame, found: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs of a bucket's members that the pairs ``found`` leave in different groups.

    Most members of a large bucket are in one group already.  They are compared with
    the others only, so the work grows with the bucket's size and not with its square.
    """
    groups = connected_components(found).withColumnRenamed("node", "content")
    members = materialize(members.join(groups, "content", "left").select("key", "content", F.coalesce("component", "content").alias("group")))
    sizes = members.groupBy("key", "group").agg(F.count("*").alias("size"))
    open_ = sizes.groupBy("key").agg(F.count("*").alias("groups"), F.sum("size").alias("members"), F.max(F.struct("size", "group")).alias("largest"))
    open_ = open_.where("groups > 1 and members > 2").withColumn("grouped", F.when(F.col("members") > BLOCK, F.col("largest.size")).otherwise(0))
    blocks = lambda count: F.ceil(count / BLOCK).cast("int")
    open_ = open_.select(
        "key",
        F.when(F.col("grouped") > 0, F.col("largest.group")).alias("largest"),
        blocks(F.col("members") - F.col("grouped")).alias("others"),
        blocks(F.col("grouped")).alias("rest"),
    )
    # Blocks of the other members come first, then those of the largest group, which do not meet each other.
    in_largest = F.col("group").eqNullSafe(F.col("largest"))
    block = lambda count: F.pmod(F.xxhash64("content"), F.col(count)).cast("int")
    members = members.join(open_, "key").withColumn("own", F.when(in_largest, F.col("others") + block("rest")).otherwise(block("others")))
    last = F.col("others") - 1 + F.when(in_largest, 0).otherwise(F.col("rest"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    members = compact(members.select("key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "content", "group"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        i, j = similar_places(rows["text"].tolist(), rows["group"].to_numpy(), similarity)
        contents = rows["content"].to_numpy()
        return pd.DataFrame({"a": contents[i], "b": contents[j]})

    return compact(members.join(texts, "content").groupBy("key", "x", "y").applyInPandas(compare, "a long, b long").distinct())


def similar_places(texts: list[str], groups: np.ndarray, similarity: float, width: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Places of all similar pairs of ``texts`` from different groups.

    The share of a text's shingles that another one has is at least their
    similarity, and gives it exactly where no shingle repeats.
    """
    shingles = [weighted_shingles(text) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(ids) for ids, _ in shingles])
    share = np.concatenate([counts / counts.sum() for _, counts in shingles])
    _, column, holders = np.unique(np.concatenate([ids for ids, _ in shingles]), return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    owner, share, column = owner[shared], share[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, share, column = owner[order], share[order], column[order]
    common = np.zeros((len(texts), len(texts)))
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        weights = np.zeros((len(texts), width), np.float32)
        weights[owner[part], column[part] - start] = share[part]
        common += weights @ (weights > 0).astype(np.float32).T
    single = np.array([counts.max() == 1 for _, counts in shingles])
    most = np.minimum(common, common.T)
    with np.errstate(divide="ignore"):
        exact = 1 / (1 / common + 1 / common.T - 1)
    most = np.where(single[:, None] & single, exact, most)
    i, j = np.nonzero(np.triu((most >= similarity - 1e-3) & (groups[:, None] != groups), 1))
    similar = np.array([shingle_similarity(shingles[a], shingles[b]) >= similarity - 1e-9 for a, b in zip(i, j)], bool)
    return i[similar], j[similar]


def _with_central(members: DataFrame) -> DataFrame:
    """Every text of a bucket with the one that has met the most texts."""
    central = members.groupBy("key").agg(F.max(F.struct("met", "content")).alias("central"))
    pairs = members.join(central, "key").where("content <> central.content")
    return pairs.select(F.col("central.content").alias("a"), F.col("content").alias("b")).distinct()


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts are at least so similar."""

    @F.pandas_udf("double")
    def similarities(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([text_similarity(x, y) for x, y in zip(a, b)], dtype="float64")

    both = pairs.join(texts.select(F.col("content").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("content").alias("b"), F.col("text").alias("text_b")), "b")
    return both.where(similarities("text_a", "text_b") >= similarity - 1e-9).select("a", "b")


def text_similarity(a: str, b: str) -> float:
    """Probability Jaccard similarity of two texts' shingles, weighted by their counts."""
    return shingle_similarity(weighted_shingles(a), weighted_shingles(b))


def shingle_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The same for shingles as ``weighted_shingles`` returns them."""
    (ids_a, counts_a), (ids_b, counts_b) = a, b
    ids = np.union1d(ids_a, ids_b)
    x, y = np.zeros(len(ids)), np.zeros(len(ids))
    x[np.searchsorted(ids, ids_a)] = counts_a
    y[np.searchsorted(ids, ids_b)] = counts_b
    # For a common shingle d, sum max(x/x_d, y/y_d): with shingles in order of y/x, a prefix counts by x, the rest by y.
    with np.errstate(divide="ignore"):
        ratio = np.where(x > 0, y / x, np.inf)
    order = np.argsort(ratio, kind="stable")
    x, y = x[order], y[order]
    sums = np.cumsum(x) / np.where(x > 0, x, 1) + (y.sum() - np.cumsum(y)) / np.where(y > 0, y, 1)
    return float(np.sum(1 / sums[(x > 0) & (y > 0)]))


def weighted_shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's shingles, sorted, and how often each occurs."""
    words = text.split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - WORDS + 1, 1)
    shingles = np.full(count, len(words) if len(words) < WORDS else WORDS, np.uint64)
    for i in range(min(WORDS, len(words))):
        shingles = _mixed(shingles + hashes[i : i + count])
    return np.unique(shingles, return_counts=True)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def band_keys(texts: list[str]) -> np.ndarray:
    """One key per band for every text; texts of similarity s share a key with probability s ** ``ROWS``."""
    registers = BANDS * ROWS
    shingles = [weighted_shingles(text) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(ids) for ids, _ in shingles])
    ids = np.concatenate([ids for ids, _ in shingles])
    rate = np.concatenate([counts for _, counts in shingles]).astype(float)
    first = np.full(len(texts) * registers, np.inf)
    holder = np.zeros(len(first), np.uint64)
    state, time = _mixed(ids), np.zeros(len(ids))
    while len(ids):
        state = _mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)) + 0.5) * 2.0**-53) / rate
        place = owner * registers + (_mixed(state ^ ids) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        holder[place[won]] = ids[won]
        latest = first.reshape(-1, registers).max(axis=1)
        go_on = time < latest[owner]
        ids, owner, rate, state, time = ids[go_on], owner[go_on], rate[go_on], state[go_on], time[go_on]
    holder = holder.reshape(len(texts), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), holder.shape[:2])
    for row in range(ROWS):
        keys = _mixed(keys + holder[:, :, row])
    return keys


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        keys = band_keys(batch.column("text").to_pylist()).view(np.int64)
        offsets = pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32))
        lists = pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("content"), lists], ["content", "bands"])
