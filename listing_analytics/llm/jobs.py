"""Corpus jobs: each applies one operator to whole tables of the folder ``location``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``embeddings`` (vec_id, embedding, label), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm import (
    exact_duplicates,
    mixing,
    near_duplicates,
    pages,
    personal_data,
    phrases,
    repeated_lines,
    secrets,
    tokenization,
    toxicity,
    vectors,
)
from listing_analytics.llm.common import read_table

#: Documents whose id has this CRC-32 remainder by 4 are held out from training.
HELD_OUT = 2


def token_digests(spark: SparkSession, location: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of the byte-level BPE ids and of the text they decode to, per document.

    ``vocabulary_path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = tokenization.encode_documents(read_table(spark, location, "documents"), tokenization.read_vocabulary(path))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """The group of near duplicates of every document, and whether the document stands for it."""
    return near_duplicates.near_duplicates(read_table(spark, location, "documents"))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """The words that a mix with source weights 5, 2 and 1 takes from every document."""
    return mixing.mix_sources(read_table(spark, location, "documents"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """A toxicity score per document, from a model that saw no label of held-out documents."""
    documents, labels = read_table(spark, location, "documents"), read_table(spark, location, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == HELD_OUT
    model = toxicity.train_toxicity_model(documents.where(~held_out), labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def exact_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """For every document, the one that stays of all with the same text apart from white space."""
    return exact_duplicates.exact_duplicates(read_table(spark, location, "documents"))


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Counts and places of personal data per document.

    Counts and ``base_sha256`` cover what the fixed patterns find; ``spans`` lists
    all spans as kind:start:end, by kind and start.
    """
    found = personal_data.find_personal_data(read_table(spark, location, "documents"))
    kinds = F.array(*[F.lit(kind) for kind in personal_data.KINDS])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    plain = F.filter("spans", lambda s: s["plain"])
    counts = [F.size(F.filter(plain, lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.sort_array("spans")).alias("spans"))


def secret_findings(spark: SparkSession, location: str) -> DataFrame:
    """Long tokens in the documents, scored by how likely each is a secret."""
    return secrets.find_secrets(read_table(spark, location, "documents"))


def embedding_links(spark: SparkSession, location: str) -> DataFrame:
    """Links between embeddings with a cosine of at least 0.95, and the groups that they connect."""
    return vectors.linked_vectors(read_table(spark, location, "embeddings"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_main_text(read_table(spark, location, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Lines of every document, how many of them go because other documents repeat them, and a digest of the rest."""
    kept = repeated_lines.drop_repeated_lines(read_table(spark, location, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, location: str) -> DataFrame:
    """The leading phrases of two to four words of each language."""
    return phrases.collocations(read_table(spark, location, "documents"))
