"""Near duplicates among embeddings, by product quantisation.

An inverted list holds the vectors nearest to one coarse centre.  A vector is
stored there as codes: the nearest of 256 centres in each part of its residual.
Every vector searches the lists that are likely to hold one similar enough (see
``VectorIndex.reached``), or with ``certainty=None`` all that can.  Looking up the codes in
tables of dot products gives each similarity up to the length of the coding error, so only
vectors that may reach the threshold are compared exactly.

Equal vectors are searched once.  Neighbouring lists share a shelf, and shelves are
cut into blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm.common import broadcast_if_small, connected_components
from listing_analytics.operators.checkpoints import materialize

COSINE = 0.95
SAMPLE = 20_000
PARTS = 8
BLOCK = 2_000
CERTAINTY = 2.5


@dataclass(frozen=True)
class VectorIndex:
    """Coarse centres, and the centres of each part of the residuals."""

    centres: np.ndarray
    parts: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> VectorIndex:
        rng = np.random.default_rng(0)
        centres = _centres(sample, lists, rng)
        residuals = sample - centres[_nearest(sample, centres)]
        return cls(centres, [_centres(part, 256, rng) for part in np.array_split(residuals, PARTS, axis=1)])

    def reached(self, vectors: np.ndarray, radii: np.ndarray, cosine: float, certainty: float | None = None) -> np.ndarray:
        """Which lists (columns) can hold a vector of at least ``cosine`` to each of ``vectors`` (rows).

        Such a vector is at most ``reach`` away.  It lies within its list's radius, and
        nearer to its list's centre than to any other, so the searching vector is at most
        ``reach`` beyond the plane halfway between that centre and its own nearest one.
        It is that far only if the two vectors differ in no other direction.  ``certainty`` counts
        the standard deviations, over all directions, of the distance that is searched instead.
        """
        reach = max(2 - 2 * cosine, 0.0) ** 0.5
        beyond = reach if certainty is None else reach * min(1.0, certainty / vectors.shape[1] ** 0.5)
        rows = []
        for k in range(0, max(len(vectors), 1), 1000):
            part = vectors[k : k + 1000]
            squares = np.maximum((part**2).sum(axis=1, keepdims=True) + _distances(part, self.centres), 0)
            own = self.centres[squares.argmin(axis=1)]
            apart = np.sqrt(np.maximum((own**2).sum(axis=1, keepdims=True) + _distances(own, self.centres), 0))
            near = squares - squares.min(axis=1, keepdims=True) <= 2 * beyond * apart + 1e-6
            rows.append(near & (np.sqrt(squares) <= radii + reach + 1e-6))
        return np.concatenate(rows)

    def shelves(self, sizes: np.ndarray) -> np.ndarray:
        """The shelf of every list: neighbouring lists with about ``BLOCK`` vectors together."""
        groups = _centres(self.centres, min(len(sizes), int(sizes.sum()) // BLOCK + 1), np.random.default_rng(0))
        order = np.argsort(_nearest(self.centres, groups), kind="stable")
        shelves = np.empty(len(sizes), np.int32)
        shelves[order] = (np.cumsum(sizes[order]) - sizes[order]) // BLOCK
        return shelves

    def codes(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        residuals = np.array_split(vectors - self.centres[lists], PARTS, axis=1)
        return np.stack([_nearest(x, centres) for x, centres in zip(residuals, self.parts)], axis=1).astype(np.uint8)

    def decoded(self, codes: np.ndarray, number: int) -> np.ndarray:
        return self.centres[number] + np.concatenate([centres[codes[:, i]] for i, centres in enumerate(self.parts)], axis=1)

    def estimated_cosines(self, queries: np.ndarray, codes: np.ndarray, number: int) -> np.ndarray:
        """Dot products with the coded vectors of a list, from one table per part."""
        total = np.repeat((queries @ self.centres[number])[:, None], len(codes), axis=1)
        for i, part in enumerate(np.array_split(queries, PARTS, axis=1)):
            total += (part @ self.parts[i].T)[:, codes[:, i]]
        return total


def linked_vectors(
    embeddings: DataFrame,
    *,
    cosine: float = COSINE,
    certainty: float | None = CERTAINTY,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Links between vectors of at least ``cosine``, counted, and what they connect.

    ``certainty`` sets how far beyond its own list a vector searches (see
    ``VectorIndex.reached``); with None no link is missed, and most lists are searched.

    Returns (``id_col``, ``n_links``, ``component_id``, ``kept``), one row per input
    row.  Vectors that are null, empty, zero or hold null or non-finite numbers link with
    nothing, others only with vectors of their own length.  A row with a null id has no component.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usable = usable.withColumn("content", F.xxhash64(F.transform("vector", lambda x: x + 0.0)))
    unique = materialize(usable.groupBy("content").agg(F.first("vector").alias("vector"), F.count("*").alias("copies")))
    lengths = unique.groupBy(F.size("vector").alias("length")).count().where(F.col("count") > 1).orderBy("length").collect()
    pairs = unique.where("false").selectExpr("content", "0L links", "content root")
    for length in lengths:  # usually one
        pairs = pairs.union(_searched(unique.where(F.size("vector") == length["length"]), cosine, certainty))
    links = pairs.groupBy("content").agg(F.sum("links").alias("links"))
    components = connected_components(pairs.select(F.col("content").alias("a"), F.col("root").alias("b")))
    found = unique.select("content", "copies").join(links, "content", "left")
    found = found.join(components.withColumnRenamed("node", "content"), "content", "left").select(
        "content",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "content").alias("component"),
    )
    members = materialize(usable.select("id", "content").join(found, "content").select("id", "n_links", "component"))
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = members.join(smallest, "component").select("id", "n_links", "component_id")
    alone = rows.select("id").join(members.select(F.col("id").alias("found")).distinct(), F.col("id").eqNullSafe(F.col("found")), "left_anti")
    alone = alone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def _searched(unique: DataFrame, cosine: float, certainty: float | None) -> DataFrame:
    """Rows (``content``, ``links``, ``root``): linked rows that a block of a list adds, and a vector it connects to."""
    sample = unique.orderBy(F.xxhash64("content"), "content").limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist()
    lists = max(1, round(unique.count() ** 0.5))
    index = unique.sparkSession.sparkContext.broadcast(VectorIndex.fit(_unit(sample), min(lists, len(sample))))

    def placed(batches):
        for batch in batches:
            vectors = _unit(batch["vector"])
            own = _nearest(vectors, index.value.centres)
            codes = index.value.codes(vectors, own)
            distance = np.linalg.norm(vectors - index.value.centres[own], axis=1)
            yield batch[["content", "copies", "vector"]].assign(list=own.astype(np.int32), distance=distance, codes=[c.tobytes() for c in codes])

    stored = materialize(unique.mapInPandas(placed, "content long, copies long, vector array<double>, list int, distance double, codes binary"))
    filled = stored.groupBy("list").agg(F.count("*").alias("size"), F.max("distance").alias("radius")).toPandas()
    sizes, radii = np.zeros(len(index.value.centres), np.int64), np.full(len(index.value.centres), -np.inf)
    sizes[filled["list"]], radii[filled["list"]] = filled["size"], filled["radius"]
    shelves = index.value.shelves(sizes)

    def searching(batches):
        for batch in batches:
            reached = index.value.reached(_unit(batch["vector"]), radii, cosine, certainty)
            yield batch.assign(shelves=[np.unique(shelves[lists]) for lists in reached])

    queries = stored.select("content", "vector").mapInPandas(searching, "content long, vector array<double>, shelves array<int>")
    queries = materialize(queries).select("content", "vector", F.explode("shelves").alias("shelf"))
    stored = stored.withColumn("shelf", F.get(F.lit(shelves.tolist()), F.col("list")))
    blocks = lambda rows, name: rows.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    blocks_ = broadcast_if_small(materialize(blocks(stored, "stored_blocks").join(blocks(queries, "query_blocks"), "shelf")))
    own = lambda count: F.pmod(F.xxhash64("content"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    stored = stored.join(blocks_, "shelf").select(
        "shelf",
        "list",
        own("stored_blocks").alias("s"),
        every("query_blocks").alias("q"),
        F.col("content").alias("stored"),
        F.col("vector").alias("stored_vector"),
        F.col("copies").alias("copies"),
        F.col("codes").alias("codes"),
    )
    queries = queries.join(blocks_, "shelf").select("shelf", every("stored_blocks").alias("s"), own("query_blocks").alias("q"), "content", "vector")

    def compare(key: tuple, x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
        if not len(x) or not len(y):
            return pd.DataFrame({"content": [], "links": [], "root": []}, dtype="int64")
        a, b = _unit(x["vector"]), _unit(y["stored_vector"])
        codes = np.frombuffer(b"".join(y["codes"]), np.uint8).reshape(len(y), PARTS)
        ids_a, ids_b = x["content"].to_numpy(), y["stored"].to_numpy()
        reached, places = index.value.reached(a, radii, cosine, certainty), []
        for number, members in y.groupby("list").indices.items():
            searching = np.flatnonzero(reached[:, number])
            error = np.linalg.norm(b[members] - index.value.decoded(codes[members], number), axis=1)
            i, j = np.nonzero(index.value.estimated_cosines(a[searching], codes[members], number) >= cosine - error - 1e-9)
            places.append((searching[i], members[j]))
        i, j = (np.concatenate(side) for side in zip(*places))
        exact = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 50_000]], b[j[k : k + 50_000]]) for k in range(0, len(i) + 1, 50_000)])
        same = (exact >= cosine) & (ids_a[i] != ids_b[j])
        i, j = i[same], j[same]
        links = np.bincount(i, y["copies"].to_numpy()[j], len(x)).astype(np.int64)
        nodes, place = np.unique(np.r_[ids_a, ids_b], return_inverse=True)
        left, right = place[: len(x)][i], place[len(x) :][j]
        root, before = np.arange(len(nodes)), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, left, root[right])
            np.minimum.at(root, right, root[left])
        counted = pd.DataFrame({"content": ids_a, "links": links, "root": ids_a})[links > 0]
        linked = np.bincount(left, minlength=len(nodes)) + np.bincount(right, minlength=len(nodes)) > 0
        return pd.concat([counted, pd.DataFrame({"content": nodes[linked], "links": 0, "root": nodes[root[linked]]})])

    keys = ["shelf", "s", "q"]
    return materialize(queries.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(compare, "content long, links long, root long"))


def _unit(vectors) -> np.ndarray:
    x = np.array([np.asarray(v, float) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * x @ centres.T


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(x[k : k + 4096], centres).argmin(axis=1) for k in range(0, len(x), 4096)])


def _centres(x: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """k-means; a centre without vectors stays where it was."""
    centres = x[rng.permutation(len(x))[:count]].copy()
    for _ in range(rounds):
        nearest = _nearest(x, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.empty_like(centres)
        for i, column in enumerate(x.T):
            sums[:, i] = np.bincount(nearest, column, len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
