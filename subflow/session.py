"""Session helpers: where jobs keep their output and state, and tuning defaults.

Jobs that write tables, checkpoints or streaming state put them under the
shared folder named by the session's ``spark.checkpoint.dir``. That folder must
be visible to every executor on a cluster, so nothing here ever falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: Files that a task keeps open while it writes a table partitioned by year.
OPEN_FILES = 64


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raise when unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/subflow/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_path(base_dir: str, table: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Write partitioned tables without sorting each task's rows by partition first.

    For tables with few partitions, such as one per calendar year: a task keeps a file open for each, so
    that what it holds are encoded columns, not all of its rows. Partitions beyond OPEN_FILES are sorted.
    """
    before = spark.conf.get(OPEN_FILES_CONF)
    if int(before) > 0:
        yield
        return
    spark.conf.set(OPEN_FILES_CONF, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Write a result as a table and return it read back.

    Reading the written table back cuts the lineage: a lost executor later on
    re-reads the table instead of recomputing the whole plan.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        # Keep exact text (market names with outer spaces) and a header row.
        writer = (writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark = df.sparkSession
    # The written schema is known: no inference, and an empty result reads back.
    reader = spark.read.format(fmt).schema(df.schema)
    if fmt == "csv":
        reader = (reader.option("header", "true")
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    out = reader.load(path)
    # Partition columns come back last; restore the written column order.
    return out.select(*df.columns)


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Like :func:`write_and_reload`, but keep a result that an earlier run finished writing.

    A job that changes tables in place stages every result this way first: when it is run again after
    an interruption, it applies what it had worked out from the unchanged tables.
    """
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    return write_and_reload(df, path, partition_by)


def tuned_builder(master: str | None = None, app_name: str = "subflow") -> SparkSession.Builder:
    """A session builder with the settings these jobs are designed for.

    AQE coalesces small shuffle partitions and splits skewed ones at run time;
    the session time zone is pinned so naive timestamps never shift; Arrow
    batches to Python workers are bounded in bytes.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Workbook packages travel to Python in Arrow batches: bound a batch
        # by bytes as well as by records, so many large files never land in
        # one worker at once.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .config("spark.ui.enabled", "false")
    )
