"""Declared schemas of the listing tables and typed reads.

A table is read from ``<location>/<name>.parquet`` (a file or a directory of
Parquet files).  Declared columns are cast to their declared types with ANSI
casts, so a value that cannot be cast fails the job instead of turning NULL;
a missing declared column fails at once.  Extra columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADVERTISEMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_day_exposition", T.DateType()),
        T.StructField("days_exposition", T.DoubleType()),
        T.StructField("last_price", T.DoubleType()),
    ]
)

FLATS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("type_id", T.StringType()),
        T.StructField("total_area", T.DoubleType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("balcony", T.DoubleType()),
        T.StructField("ceiling_height", T.DoubleType()),
        T.StructField("floor", T.IntegerType()),
        T.StructField("floors_total", T.IntegerType()),
    ]
)

CITY_SCHEMA = T.StructType(
    [T.StructField("city_id", T.StringType()), T.StructField("city", T.StringType())]
)

SETTLEMENT_TYPE_SCHEMA = T.StructType(
    [T.StructField("type_id", T.StringType()), T.StructField("type", T.StringType())]
)

SALE_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("sale_price", T.DoubleType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("total_area", T.DoubleType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("floor", T.IntegerType()),
        T.StructField("floors_total", T.IntegerType()),
    ]
)

LISTING_TABLE_SCHEMAS: dict[str, T.StructType] = {
    "advertisement": ADVERTISEMENT_SCHEMA,
    "flats": FLATS_SCHEMA,
    "city": CITY_SCHEMA,
    "settlement_type": SETTLEMENT_TYPE_SCHEMA,
}
TABLE_SCHEMAS = LISTING_TABLE_SCHEMAS | {"sale_registry": SALE_REGISTRY_SCHEMA}


class SchemaMismatchError(ValueError):
    """A declared column is missing from a table."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def apply_schema(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Casts the declared columns of ``df`` to ``schema``; extra columns follow unchanged.

    An uncastable value raises when the rows are read, whether or not the
    session uses ANSI mode.  A declared column that is absent raises immediately.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatchError(f"{name}: missing declared column(s) {missing}")
    declared = {f.name for f in schema.fields}
    typed = []
    for field in schema.fields:
        column = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            typed_value = column.try_cast(field.dataType)
            error = F.raise_error(F.lit(f"{name}: a value of {field.name} is not of type {field.dataType.simpleString()}"))
            lost = column.isNotNull() & typed_value.isNull()
            column = F.when(lost, error.cast(field.dataType)).otherwise(typed_value)
        typed.append(column.alias(field.name))
    extra = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*typed, *extra)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Reads one table with its declared column types."""
    if name not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(TABLE_SCHEMAS)}")
    raw = spark.read.parquet(table_path(location, name))
    return apply_schema(raw, TABLE_SCHEMAS[name], name)


@dataclass(frozen=True)
class ListingTables:
    """The four tables of one extract, typed but otherwise as stored.

    ``advertisement`` keeps its repeated rows; ``listings`` is the
    de-duplicated view (one row per listing id) that the reports use.
    """

    advertisement: DataFrame
    flats: DataFrame
    city: DataFrame
    settlement_type: DataFrame

    @property
    def listings(self) -> DataFrame:
        return distinct_listings(self.advertisement)


def distinct_listings(advertisement: DataFrame) -> DataFrame:
    """One row per listing id.

    Rows sharing an id are identical copies, so any copy will do.  Grouping on
    ``id`` alone (rather than on every column) leaves the result hash
    partitioned by ``id``, which the join with ``flats`` then reuses; partial
    aggregation drops copies before the shuffle, so even an id with a huge
    number of copies costs one row per map task.  Apply row filters before
    calling this: Spark cannot push a filter on a non-key column through the
    de-duplication.
    """
    return advertisement.dropDuplicates(["id"])


def load_tables(spark: SparkSession, location: str) -> ListingTables:
    """Reads the four tables found under ``location``."""
    return ListingTables(
        advertisement=read_table(spark, location, "advertisement"),
        flats=read_table(spark, location, "flats"),
        city=read_table(spark, location, "city"),
        settlement_type=read_table(spark, location, "settlement_type"),
    )
