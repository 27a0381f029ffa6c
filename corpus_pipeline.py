"""A training corpus from raw documents, in five stages.

``STAGES`` lists them in order.  A stage takes the session, the documents that
the stage before it left, and the folder with the other tables; ``run`` writes
each result as Parquet to the session's checkpoint folder and hands it on.

All stages accept nulls in any column, repeated rows, empty tables and extra
columns, which they pass on unchanged; a null text counts as empty.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.llm import common, exact_duplicates, mixing, near_duplicates, tokenization, toxicity
from listing_analytics.operators.checkpoints import checkpoint_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; the model learns from all labelled ones.

    Repeated rows get the same score, so they stay or go together.
    """
    model = toxicity.train_toxicity_model(docs, common.read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(docs, model) < toxicity.THRESHOLD)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per text, white space aside: the longest, then that with the smallest id (a null id comes last).

    Of all empty texts one stays.
    """
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Documents without an id stay.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice.

    Documents without a source form a source of their own.
    """
    return mixing.repeat_to_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to; an empty text has no ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokenization.encode_documents(docs, tokenization.read_vocabulary(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` of ``sf_dir``."""
    docs = common.read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
