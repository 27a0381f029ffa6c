"""Saving reports as Parquet tables for BI tools.

A table lives under its location as one visible snapshot, ``snapshot=<run id>/``.
A publish writes the new version to a hidden folder (``_staged-...``), which
replaces the visible one when it is complete.  The version before it stays as
``_replaced-...``, which Spark and most readers of Parquet folders skip: reading
the location gives the newest version alone, nothing is deleted, and a failed
run leaves the table as it was.  Run ids sort by time.

Reports are written with their own schema and read back with it, so column
names, order and types (partition columns included) survive the round trip.
A plain read of the location adds the column ``snapshot`` with the run id.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOT_PREFIX = "snapshot="
# Spark skips folders that start with an underscore only if their names hold no "=".
STAGED_PREFIX = "_staged-"
REPLACED_PREFIX = "_replaced-"


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def snapshot_path(location: str, run_id: str, prefix: str = SNAPSHOT_PREFIX) -> str:
    return f"{location.rstrip('/')}/{prefix}{run_id}"


def default_output(spark: SparkSession, name: str) -> str:
    """Location of a named output table under the session's warehouse directory."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/listing_analytics/{name}"


def publish_table(
    df: DataFrame, location: str, partition_by=(), run_id: str | None = None
) -> DataFrame:
    """Writes ``df`` as the new version of the table at ``location``; returns it as read back."""
    run_id = run_id or new_run_id()
    stage_table(df, location, run_id, partition_by)
    return show_staged(df.sparkSession, location, run_id, df.schema)


def stage_table(df: DataFrame, location: str, run_id: str, partition_by=()) -> None:
    """Writes ``df`` next to the table at ``location``, where its readers don't see it yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(snapshot_path(location, run_id, STAGED_PREFIX))


def show_staged(spark: SparkSession, location: str, run_id: str, schema: T.StructType) -> DataFrame:
    """Makes the staged version ``run_id`` the content of the table; returns it as read back."""
    hide_snapshots(spark, location, keep=run_id)
    path = snapshot_path(location, run_id)
    _rename(spark, snapshot_path(location, run_id, STAGED_PREFIX), path)
    return read_snapshot(spark, path, schema)


def hide_snapshots(spark: SparkSession, location: str, keep: str) -> None:
    """Hides the visible versions of the table at ``location`` from its readers, except ``keep``."""
    for run_id in _snapshots(spark, location, SNAPSHOT_PREFIX, "") - {keep}:
        _rename(spark, snapshot_path(location, run_id), snapshot_path(location, run_id, REPLACED_PREFIX))


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads one snapshot with the given schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def latest_snapshot(spark: SparkSession, location: str) -> str:
    """Path of the newest complete version of the table at ``location``, which may be empty.

    Only the versions' folders are listed, not their files.  While a publish
    replaces the visible version, or after it stopped there, this is the one before.
    """
    for prefix in (SNAPSHOT_PREFIX, REPLACED_PREFIX):
        runs = _snapshots(spark, location, prefix, "/_SUCCESS")
        if runs:
            return snapshot_path(location, max(runs), prefix)
    raise FileNotFoundError(f"no snapshot under {location}")


def read_table_snapshot(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Reads the current (newest) content of a published table."""
    return read_snapshot(spark, latest_snapshot(spark, location), schema)


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _snapshots(spark: SparkSession, location: str, prefix: str, file: str) -> set[str]:
    """Run ids of the versions whose folders start with ``prefix`` and hold ``file``."""
    folder, system = _file_system(spark, location)
    found = system.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{prefix}*{file}")) or []
    paths = [status.getPath() for status in found]
    return {(path.getParent() if file else path).getName().removeprefix(prefix) for path in paths}


def _rename(spark: SparkSession, old: str, new: str) -> None:
    path, system = _file_system(spark, old)
    if not system.rename(path, _file_system(spark, new)[0]):
        raise OSError(f"could not rename {old} to {new}")


def replace_partitions(df: DataFrame, snapshot: str, column: str, values: list) -> None:
    """Replaces the partitions ``column`` = each of ``values`` of a saved table by the rows of ``df``.

    ``snapshot`` is the folder of the table's visible version, partitioned by ``column``; ``df`` holds
    the rows of those partitions.  All other folders stay untouched, and the earlier content of
    the replaced ones stays out of sight.
    """
    if not values:
        return
    spark, run_id = df.sparkSession, new_run_id()
    staged = f"{snapshot}/{STAGED_PREFIX}{run_id}"
    df.write.partitionBy(column).parquet(staged)
    saved = _snapshots(spark, snapshot, f"{column}=", "")
    for value in map(str, values):
        if value in saved:
            _rename(spark, f"{snapshot}/{column}={value}", f"{snapshot}/{REPLACED_PREFIX}{run_id}-{value}")
        _rename(spark, f"{staged}/{column}={value}", f"{snapshot}/{column}={value}")
