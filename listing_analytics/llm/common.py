"""Helpers shared by the corpus operators: compact intermediates and graph components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators.checkpoints import materialize

LINKS_PER_PARTITION = 50_000


def compact(df: DataFrame, rows: int = LINKS_PER_PARTITION) -> DataFrame:
    """``df`` kept in the checkpoint folder, then read in partitions of about ``rows`` narrow rows, so that small tables cause few files."""
    df = materialize(df)
    return df.coalesce(df.count() // rows + 1)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``location``."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has an edge.

    ``edges`` has two bigint columns, ``a`` and ``b``, in any order and with
    any repeats.  Returns (``node``, ``component``), one row per node.  Rounds
    of large-star and small-star replace each node's links by links to its
    smallest neighbour until nothing changes; the number of rows never exceeds
    the number of edges, however many links one node has.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = compact(links.distinct())
    state = _fingerprint(links)
    # Later steps of a round read the shuffled links in as few partitions as the round began with.
    parts = state[0] // LINKS_PER_PARTITION + 1
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").coalesce(parts).distinct().coalesce(parts)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = compact(small.union(lowest.select("a", F.col("low").alias("b"))).coalesce(2 * parts).distinct())
        before, state = state, _fingerprint(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum, equal for equal sets of links."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return row[0], int(row[1] or 0)


def broadcast_if_small(df: DataFrame, rows: int = 50_000) -> DataFrame:
    """``df`` marked for broadcasting when it has at most ``rows`` rows; otherwise Spark picks the join.

    ``df`` should be materialized and narrow, since its rows are counted first.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    upper, lower = (F.lit("".join(chr(start + i) for i in range(26))) for start in (65, 97))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.call_function("translate", text, upper, lower))
