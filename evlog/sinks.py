"""Table writers: append, and swap-after-success.

Tables are parquet folders.  A rebuild writes a complete new folder and only
then points readers at it, so a failed or half-finished job never leaves a
half-written table behind; a later run simply writes another folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def append(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_version(df: DataFrame, table_root: str, partition_by: str | None = None) -> str:
    """Write a complete new version folder of a table and return it once the write has succeeded.

    Rows are gathered by `partition_by` for few files; Spark splits a large partition over several tasks.
    """
    target = f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex}"
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    _set_current(df.sparkSession, table_root, target)
    return target


def _set_current(spark: SparkSession, table_root: str, target: str) -> None:
    """Point the table at a finished version: a one-line pointer file written after the data."""
    spark.createDataFrame([(target,)], "path string").coalesce(1).write.mode("overwrite").text(
        f"{table_root.rstrip('/')}/_current")


def current_version(spark: SparkSession, table_root: str) -> str:
    return spark.read.text(f"{table_root.rstrip('/')}/_current").first()[0]


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, table_root))
