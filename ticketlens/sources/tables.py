"""Reading ticket tables from Parquet folders or line-delimited JSON."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ticket table, with its nested schema as stored."""
    return read_table(spark, tables_dir, "tickets")


def json_scan(
    spark: SparkSession, path: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read line-delimited JSON tickets from any path Spark can read.

    Without a schema the reader infers one (a full pass over the input). A
    line that is not valid JSON becomes a row of NULLs with its text in
    ``_corrupt_record`` when that column is part of the schema.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
