"""Streaming sources and idempotent micro-batch sinks.

File sources remember the files they have read in the query's checkpoint, so
a stopped query resumes with exactly the files it has not processed. Sinks
written from ``foreachBatch`` write each micro-batch to its own
``batch_id=N`` folder with overwrite: a batch replayed after a failure
replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subflow.schema import ACTIVITY_SCHEMA, WORKBOOKS_SCHEMA
from subflow.session import path_exists


def table_glob(base_dir: str, table: str) -> str:
    """A path pattern matching exactly one named table of a folder of tables.

    A file stream source needs a folder or a pattern; the pattern lets a
    stream read one table's file or folder among its neighbours.
    """
    return f"{base_dir.rstrip('/')}/{table}.parque[t]"


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files appearing under ``path``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def activity_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, ACTIVITY_SCHEMA, max_files_per_trigger)


def workbook_listing_stream(spark: SparkSession, path: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, WORKBOOKS_SCHEMA, max_files_per_trigger)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _snapshot_ids(spark: SparkSession, snapshot_root: str) -> list[int]:
    """Batch ids of the snapshots written under ``snapshot_root`` (``upto=N`` folders)."""
    if not path_exists(spark, snapshot_root):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(snapshot_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("upto=") and path_exists(
            spark, f"{snapshot_root}/{name}/_SUCCESS"
        ):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_rows(spark: SparkSession, log_path: str, keys: list[str],
                snapshot_root: str | None = None) -> DataFrame:
    """The most recent row per key of a micro-batch log (highest batch id).

    With snapshots, only the newest complete snapshot and the batches logged
    after it are read: the batch id is a partition column, so older batch
    folders are pruned and the read stays bounded however long the stream runs.
    """
    log = spark.read.parquet(log_path)
    values = [c for c in log.columns if c != "batch_id"]
    ids = _snapshot_ids(spark, snapshot_root) if snapshot_root else []
    if ids:
        upto = ids[-1]
        snapshot = spark.read.parquet(f"{snapshot_root}/upto={upto}").select(
            *values, F.lit(upto).cast(log.schema["batch_id"].dataType).alias("batch_id")
        )
        log = snapshot.unionByName(log.where(F.col("batch_id") > upto).select(*values, "batch_id"))
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), "batch_id").alias("row")
    )
    return latest.select("row.*")


def snapshot_log(spark: SparkSession, log_path: str, keys: list[str], snapshot_root: str,
                 batch_id: int) -> None:
    """Write the latest row per key as of ``batch_id`` as a new snapshot."""
    latest = latest_rows(spark, log_path, keys, snapshot_root)
    latest.write.mode("overwrite").parquet(f"{snapshot_root}/upto={batch_id}")
