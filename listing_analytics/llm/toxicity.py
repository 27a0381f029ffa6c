"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Only toxic examples need a label.  The rest of the training texts are
unlabelled and hold toxic ones too, at the rate of the class prior; subtracting
that part from their loss gives an unbiased risk, which is kept from turning
negative (non-negative positive-unlabelled learning).  The classifier is linear
over the hashed words and word beginnings that are clearly more or less common in
toxic texts, trained with numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType
from xxhash import xxh3_64_intdigest

from listing_analytics.llm.common import broadcast_if_small

FEATURE_BITS = 18
BEGINNINGS = (5, 6)
MAX_TOXIC, MAX_UNLABELLED = 3_000, 9_000
THRESHOLD = 0.3
TELLING = 5.0
_CACHED_WORDS = 300_000


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per hashed feature and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> pd.Series:
        """Scores from 0 to 1; an empty text gets the score of the bias alone."""
        features = (text_features(text) for text in texts)
        margins = [self.bias + float(self.weights[ids] @ values) for ids, values in features]
        return pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))), dtype="float64")


def toxicity_score(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """The score of every whole text (null: empty) as a column expression."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield shared.value.score(batch)

    return score(F.coalesce(F.col(text_col), F.lit("")))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Fits the classifier on texts of ``documents``.

    ``labels`` has ``id_col`` and ``toxic`` (1 or 0; null rows are skipped).  The
    class prior is the share of toxic rows in it.  At most ``max_toxic`` toxic
    and ``max_unlabelled`` unlabelled documents are used, those with the lowest
    hash of their id, so that reruns agree.  Without a toxic text every score is 0.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col("toxic").isNotNull())
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    order = F.xxhash64(id_col, F.lit("sample"))
    toxic = known.where("toxic = 1").select(id_col).distinct().orderBy(order, id_col).limit(max_toxic)
    others = documents.where(F.col(id_col).isNotNull()).select(id_col).distinct().orderBy(order, id_col).limit(max_unlabelled)
    chosen = toxic.withColumn("positive", F.lit(True)).union(others.withColumn("positive", F.lit(False)))
    chosen = chosen.groupBy(F.col(id_col).alias("chosen")).agg(
        F.max("positive").alias("positive"), F.min("positive").alias("only_positive")
    )
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.join(broadcast_if_small(chosen), F.col("id") == F.col("chosen"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _Sparse.of(batch.column("text").to_pylist())
            lists = [pa.ListArray.from_arrays(pa.array(found.starts, pa.int32()), pa.array(x)) for x in (found.ids, found.values)]
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "positive", "unlabelled"]).columns, *lists], schema.names)

    texts = texts.select("id", "positive", (~F.col("only_positive")).alias("unlabelled"), "text")
    schema = texts.drop("text").schema.add("ids", ArrayType(IntegerType())).add("values", ArrayType(FloatType()))
    sample = texts.mapInArrow(features, schema).toArrow().sort_by("id")
    positive, unlabelled = (_Sparse.collected(sample.filter(sample[which])) for which in ("positive", "unlabelled"))
    if len(positive.starts) < 2 or len(unlabelled.starts) < 2:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), -30.0)
    return _fit(positive, unlabelled, prior)


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word beginnings of a text, with damped counts."""
    words = text.lower().split()
    if len(_word_features) > _CACHED_WORDS:
        _word_features.clear()
    ids = np.fromiter(chain.from_iterable(map(_word_features.__getitem__, words)), np.int64)
    ids, counts = np.unique(ids, return_counts=True)
    return ids, np.log1p(counts).astype(np.float32)


class _WordFeatures(dict):
    """Feature numbers of words seen by this process."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        bare = word.strip(".,;:!?#$%&*\"'()")
        parts = {bare, *(f"{bare[:n]}-" for n in BEGINNINGS if len(bare) >= n)}
        self[word] = found = tuple(xxh3_64_intdigest(part) >> (64 - FEATURE_BITS) for part in parts)
        return found


_word_features = _WordFeatures()


@dataclass
class _Sparse:
    """Texts as one long list of features, cut at ``starts``."""

    ids: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> _Sparse:
        empty = (np.zeros(1, np.int64), np.zeros(1, np.float32))  # reduceat needs an entry for every text
        pairs = [found if len((found := text_features(text))[0]) else empty for text in texts]
        starts = np.cumsum([0] + [len(ids) for ids, _ in pairs])
        ids, values = zip(empty, *pairs)
        return cls(np.concatenate(ids)[1:].astype(np.int32), np.concatenate(values)[1:], starts)

    @classmethod
    def collected(cls, rows: pa.Table) -> _Sparse:
        ids, values = (_joined(rows[name]) for name in ("ids", "values"))
        starts = np.r_[0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
        return cls(ids.flatten().to_numpy(), values.flatten().to_numpy(), starts)

    def batch(self, chosen: np.ndarray) -> _Sparse:
        lengths = self.starts[chosen + 1] - self.starts[chosen]
        starts = np.r_[0, np.cumsum(lengths)]
        at = np.repeat(self.starts[chosen] - starts[:-1], lengths) + np.arange(starts[-1])
        return _Sparse(self.ids[at], self.values[at], starts)

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.add.reduceat(weights[self.ids] * self.values, self.starts[:-1]) + bias

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        """Slope of the loss by weight, and by bias at the end."""
        slopes_by_entry = np.repeat(slopes, np.diff(self.starts)) * self.values
        return np.r_[np.bincount(self.ids, slopes_by_entry, 1 << FEATURE_BITS), slopes.sum()]


def _joined(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _telling_features(positive: _Sparse, unlabelled: _Sparse) -> np.ndarray:
    """Whether the share of texts with a feature differs between the two samples by ``TELLING`` standard errors."""
    sizes = np.array([len(positive.starts) - 1, len(unlabelled.starts) - 1])
    texts = np.stack([np.bincount(x.ids, x.values > 0, 1 << FEATURE_BITS) for x in (positive, unlabelled)])
    share = (texts.sum(axis=0) + 1) / (sizes.sum() + 2)
    error = np.sqrt(share * (1 - share) * (1 / sizes).sum())
    return np.abs(texts[0] / sizes[0] - texts[1] / sizes[1]) > TELLING * error


def _fit(positive: _Sparse, unlabelled: _Sparse, prior: float, epochs: int = 30, size: int = 1_000, rate: float = 0.05) -> ToxicityModel:
    """Minimises prior * P(loss as toxic) + max(0, U(loss as clean) - prior * P(loss as clean)) with Adam steps."""
    rng = np.random.default_rng(0)
    n_positive, n_unlabelled = len(positive.starts) - 1, len(unlabelled.starts) - 1
    state = np.zeros((1 << FEATURE_BITS) + 1)
    state[-1] = -1.0
    mean, square, step = np.zeros_like(state), np.zeros_like(state), 0
    telling = np.r_[_telling_features(positive, unlabelled), True]
    sigmoid = lambda margin: 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    for _ in range(epochs):
        order = rng.permutation(n_unlabelled)
        for start in range(0, n_unlabelled, size):
            u = unlabelled.batch(order[start : start + size])
            p = positive.batch(rng.integers(0, n_positive, min(size, n_positive)))
            margin_u, margin_p = u.margins(state[:-1], state[-1]), p.margins(state[:-1], state[-1])
            clean_risk = np.logaddexp(0, margin_u).mean() - prior * np.logaddexp(0, margin_p).mean()
            as_clean = u.gradient(sigmoid(margin_u) / len(margin_u)) - p.gradient(prior * sigmoid(margin_p) / len(margin_p))
            if clean_risk >= 0:
                gradient = as_clean - p.gradient(prior * sigmoid(-margin_p) / len(margin_p))
            else:
                gradient = -as_clean
            gradient = (gradient + np.r_[1e-6 * state[:-1], 0.0]) * telling
            step += 1
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.999 * square + 0.001 * gradient**2
            state -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(state[:-1].astype(np.float32), float(state[-1]))
