"""Continuous intake of listing rows with Structured Streaming.

Both jobs read listing rows as a file stream with the declared schema, in any
order and any split into files, and keep one row per listing id with
streaming de-duplication (its state is partitioned by ``id`` across the
shuffle partitions; use the RocksDB state store provider for large id sets).
Progress and state live in a checkpoint, so a stopped job resumes where it
left off: nothing is lost and nothing is counted twice.

They run with ``trigger(availableNow=True)``: each call processes what has
arrived and stops.  Schedule the call, or use a processing-time trigger, for
a job that runs continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions import expressions as E
from listing_analytics.sources import sinks
from listing_analytics.sources.tables import ADVERTISEMENT_SCHEMA, apply_schema

MONTHLY_SCHEMA = "month_start date, publish_count bigint, active_count bigint"


def listing_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    file_filter: str | None = None,
) -> DataFrame:
    """Listing rows arriving as Parquet files in the folder ``source``, typed as the batch intake types them.

    The files already there tell which columns are stored: a missing declared
    column fails, others are cast, and extra columns follow unchanged.
    ``file_filter`` (a glob on file names) limits the stream to matching files.
    """
    files = spark.read.option("pathGlobFilter", file_filter) if file_filter else spark.read
    reader = spark.readStream.schema(files.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return apply_schema(reader.parquet(source), ADVERTISEMENT_SCHEMA, "advertisement")


def stream_source(spark: SparkSession, table: str) -> tuple[str, str | None]:
    """Folder and file filter that stream the table stored at ``table``.

    A table stored as one Parquet file is streamed from its folder with a
    filter on its file name; a table stored as a folder is streamed as is.
    """
    files = spark.read.parquet(table).inputFiles()
    path = table.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(path.split("://")[-1]):
        folder, _, name = path.rpartition("/")
        return folder, name
    return path, None


def _checkpoint(output: str, checkpoint: str | None) -> str:
    return checkpoint or f"{output.rstrip('/')}/_checkpoint"


def ingest_listings_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    file_filter: str | None = None,
) -> DataFrame:
    """Appends each new listing id once to the listing table at ``output``; returns the table.

    The Parquet file sink commits files through its metadata log together with
    the checkpoint, so the table read back holds exactly the committed rows.
    """
    rows = listing_stream(spark, source, max_files_per_trigger, file_filter).dropDuplicates(["id"])
    query = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", _checkpoint(output, checkpoint))
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(output)


def publication_month_stats_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    file_filter: str | None = None,
) -> DataFrame:
    """Keeps the monthly publication counts at ``output`` up to date; returns the current table.

    Rows of one id are counted once (streaming de-duplication), late and
    out-of-order dates included: nothing is dropped for lateness.  Each batch
    writes the complete monthly table as a new snapshot named after the batch
    id; a replayed batch rewrites identical rows, which the read collapses.
    """
    rows = listing_stream(spark, source, max_files_per_trigger, file_filter).dropDuplicates(["id"])
    monthly = rows.groupBy(E.month_start("first_day_exposition").alias("month_start")).agg(
        F.count(F.lit(1)).alias("publish_count"),
        F.count_if(F.col("days_exposition").isNull()).alias("active_count"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch{batch_id:012d}"
        counts = batch.select("month_start", "publish_count", "active_count")
        counts.write.mode("append").parquet(sinks.snapshot_path(output, run_id))
        sinks.hide_snapshots(spark, output, keep=run_id)

    query = (
        monthly.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", _checkpoint(output, checkpoint))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table = sinks.read_table_snapshot(spark, output, _monthly_schema(spark))
    return table.dropDuplicates(["month_start"])


def _monthly_schema(spark: SparkSession):
    return spark.createDataFrame([], MONTHLY_SCHEMA).schema
