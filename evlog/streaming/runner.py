"""Starting, draining and reading streaming jobs, and the keyed change-table sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from evlog.session import run_dir

DEFAULT_TRIGGER = "1 second"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """A processing-time trigger ('1 second'), or None to drain what is available and stop."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def job_folders(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    """(table folder, checkpoint folder) of a job; a fresh run folder when none is given."""
    root = out or run_dir(spark, name)
    return f"{root}/table", f"{root}/_checkpoint"


def batch_writer(table: str, partition_by: str | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing each micro-batch to its own folder.

    A batch replayed after a failure overwrites its own folder, so the table
    holds every batch exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{table}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """All micro-batch folders of a table, with their batch_id."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.option("basePath", table).parquet(f"{table}/batch_id=*")


def latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current row per key from a change table: the row of the newest batch."""
    rest = [c for c in changes.columns if c not in (*keys, "batch_id")]
    return (changes.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]))
