"""Tables that the jobs of this package read and keep between steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evlog.session import run_dir, table_path


#: Bytes of rows that go to a Python worker at once. Texts may be long, and several copies of a batch exist on the way.
BATCH_BYTES = 8 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back.

    Several later steps read the rows, and a lost executor costs only the step that was
    running. The files stay until they are discarded or the checkpoint folder is emptied.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    df.write.option("compression", "zstd").parquet(path)
    result = spark.read.schema(df.schema).parquet(path)
    result.stored_in = path
    return result


def discard(rows: DataFrame) -> None:
    """Remove the files that `stored` wrote for these rows, once nothing reads them any more."""
    spark = rows.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(rows.stored_in)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    forget_shuffles(spark)


def forget_shuffles(spark: SparkSession) -> None:
    """Let Spark delete what finished steps have shuffled, which it does once their plans are collected as garbage."""
    spark._jvm.System.gc()


def text_slices(batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their `text` columns hold about `max_bytes`, or one longer text.

    Null texts become empty ones. This bounds the memory of the array code below.
    """
    for batch in batches:
        at = batch.schema.get_field_index("text")
        batch = batch.set_column(at, "text", pc.fill_null(batch.column(at), ""))
        sizes = pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False)
        begin = total = 0
        for i, size in enumerate(sizes.tolist()):
            if total and total + size > max_bytes:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += size
        if begin < len(sizes):
            yield batch.slice(begin)


def add_columns(df: DataFrame, compute, added: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """Columns that `compute(batch)` returns for small slices of the rows, in place of any of the same name.

    `added` names and types them as in DDL; `compute` returns a dict of arrays. With "text"
    among them the text is replaced. Columns in `drop` do not appear in the result.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if f.name not in {*new.names, *drop}]
    kinds = to_arrow_schema(new)

    def run(batches):
        for batch in text_slices(batches):
            made = compute(batch)
            columns = [batch.column(f.name) for f in kept] + [pa.array(made[f.name], f.type) if not isinstance(made[f.name], pa.Array) else made[f.name].cast(f.type) for f in kinds]
            yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in kept), *new.names])

    return df.mapInArrow(run, StructType([*kept, *new.fields]))


def listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, with the row that each stands in; null lists have none."""
    return (pc.list_parent_indices(column).to_numpy(zero_copy_only=False),
            pc.list_flatten(column).to_numpy(zero_copy_only=False))
