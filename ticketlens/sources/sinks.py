"""Writing result tables to a shared folder."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


#: Folders that this process has written, by the table read back from them.
_stored_in: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data: the
    session's ``spark.checkpoint.dir``, else the checkpoint folder already set
    on the SparkContext. Reliable ``checkpoint()`` calls use the same folder."""
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base and context.master.startswith("local"):
        # A single-machine session may use a folder of its own; a cluster
        # must name a shared one.
        base = tempfile.mkdtemp(prefix="ticketlens-")
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for table ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/ticketlens/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet to ``path`` and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    This cuts lineage, survives the loss of executors and tells Spark the
    table's size when it plans joins. The shuffle files behind the table are
    not needed afterwards and are removed at once."""
    spark = df.sparkSession
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    path = output_path(spark, name)
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
    table = spark.read.schema(df.schema).parquet(path)
    _stored_in[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this run, once nothing that is
    still to be computed reads them. Other DataFrames are left alone."""
    for table in tables:
        if path := _stored_in.pop(table, None):
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_partitioned(df: DataFrame, path: str, column: str) -> str:
    """Write ``df`` partitioned by ``column``, replacing only the partitions
    present in ``df`` and leaving all others as they are."""
    # The rebalance hint clusters rows by the partition column but lets
    # adaptive execution split a large value over several tasks and merge
    # small ones, so no month lands in one task and few small files appear.
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    return path
