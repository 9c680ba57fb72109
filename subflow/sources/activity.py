"""Activity sources and sinks: checked scans, the typed table and exports.

A scan first reads the file footers (no data) to check that every required
column is present with the declared type, then reads with the declared schema
so that Parquet pushes filters down and prunes the columns a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subflow.functions.calendar import day_of, with_calendar
from subflow.schema import (
    ACTIVITY_SCHEMA,
    REGIONS_SCHEMA,
    REQUESTS_SCHEMA,
    TYPED_ACTIVITY_SCHEMA,
    UPDATES_SCHEMA,
    WORKBOOKS_SCHEMA,
)
from subflow.session import table_path, unsorted_partitions, write_and_reload


class SchemaMismatch(ValueError):
    """A source lacks a required column or holds it with another type."""


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if declared == found:
        return True
    # A day may arrive as a date or as a naive timestamp; both decode the same.
    day_types = (T.DateType, T.TimestampNTZType)
    return isinstance(declared, day_types) and isinstance(found, day_types)


def check_schema(found: T.StructType, declared: T.StructType, source: str) -> None:
    """Raise SchemaMismatch naming every missing or retyped column."""
    have = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    retyped = [
        f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in declared.fields
        if f.name in have and not _compatible(f.dataType, have[f.name])
    ]
    if missing or retyped:
        parts = []
        if missing:
            parts.append("missing " + ", ".join(missing))
        parts.extend(retyped)
        raise SchemaMismatch(f"{source}: " + "; ".join(parts))


def read_checked(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Read a table with a declared schema after checking its own schema.

    ``fmt`` is 'parquet' or 'csv' for files at ``path``, or 'table' for a
    catalog table named by ``path``.
    """
    if fmt == "table":
        df = spark.table(path)
        check_schema(df.schema, schema, path)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if fmt == "parquet":
        check_schema(spark.read.parquet(path).schema, schema, path)
        # A partitioned folder adds its partition columns; keep the declared shape.
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if fmt == "csv":
        header = spark.read.option("header", "true").option("inferSchema", "false").csv(path).columns
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise SchemaMismatch(f"{path}: missing " + ", ".join(missing))
        # Market names are exact text: keep leading and trailing spaces,
        # which the CSV reader would otherwise trim.
        return (
            spark.read.schema(schema)
            .option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
        )
    raise ValueError(f"unsupported format {fmt!r}")


def read_activity(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw activity rows with the declared activity schema."""
    return read_checked(spark, path, ACTIVITY_SCHEMA, fmt)


def read_typed_activity(spark: SparkSession, path: str) -> DataFrame:
    """The typed activity table written by :func:`write_typed_activity`."""
    df = spark.read.parquet(path)
    check_schema(df.schema, TYPED_ACTIVITY_SCHEMA, path)
    return df.select(*TYPED_ACTIVITY_SCHEMA.fieldNames())


def activity_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``activity`` table of a folder of tables."""
    return read_activity(spark, table_path(base_dir, "activity"))


def updates_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``activity_updates`` table: restated and late activity rows."""
    return read_checked(spark, table_path(base_dir, "activity_updates"), UPDATES_SCHEMA)


def requests_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``report_requests`` table."""
    return read_checked(spark, table_path(base_dir, "report_requests"), REQUESTS_SCHEMA)


def regions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``market_regions`` table: official name and region of each spelling of a market."""
    return read_checked(spark, table_path(base_dir, "market_regions"), REGIONS_SCHEMA)


def workbooks_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``workbooks`` listing: one row per landed spreadsheet file."""
    return read_checked(spark, table_path(base_dir, "workbooks"), WORKBOOKS_SCHEMA)


def to_typed(df: DataFrame) -> DataFrame:
    """Activity with the day as a date; every other column copied unchanged."""
    cols = [day_of("activity_date").alias("activity_date")]
    cols += [F.col(c) for c in TYPED_ACTIVITY_SCHEMA.fieldNames()[1:]]
    return df.select(*cols)


def write_typed_activity(df: DataFrame, path: str) -> DataFrame:
    """Write the typed table partitioned by year of the day and read it back.

    Partitioning by year lets a year-filtered report prune whole folders.
    """
    typed = to_typed(df).withColumn("activity_year", F.year("activity_date"))
    with unsorted_partitions(df.sparkSession):
        typed.write.mode("overwrite").partitionBy("activity_year").parquet(path)
    return read_typed_activity(df.sparkSession, path)


def write_detail(df: DataFrame, path: str) -> DataFrame:
    """Write an enriched slice of detail rows and read it back."""
    return write_and_reload(with_calendar(df), path)
