"""Ordered per-key scans that stay parallel when one key is hot.

A plain window partitioned by entity puts every row of an entity into one
task; with one entity holding a large share of the log that task dominates
the job.  The helpers here cut each key's ordered rows into blocks of a
bounded width of the (integer) order column, scan inside each (key, block)
with an ordinary window, and carry the state between blocks through a small
per-block summary (one row per block).  Every window therefore sees at most
`block` order values of one key, and the summary table is `block` times
smaller than the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlog.session import checkpoint_root, cut_lineage

# Width of one block of the order column (versions, ingest sequence numbers).
BLOCK = 4096


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on keys where a null key matches a null key (rows of a null key form one group)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def last_before(df: DataFrame, keys: Sequence[str], order: str, markers: Sequence[str],
                inclusive: bool = False, tie: Sequence[str] = (), block: int | None = None,
                suffix: str = "_last", null_keys: bool = True) -> DataFrame:
    """For every row, the last non-null value of each marker column among earlier rows of its key.

    Rows are ordered by `order` (an integer column) then `tie`; `inclusive`
    also counts the row itself.  Markers are usually structs, so that a marker
    holding a null value still counts as set.  Adds `<marker><suffix>` columns.
    `null_keys=False` promises keys are never null and allows a plain equi-join.
    """
    keys = list(keys)
    blk = "_blk"
    block = block or BLOCK
    staged = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)).cast("long"))
    order_by = [F.col(order)] + [F.col(t) for t in tie]
    upper = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*keys, blk).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, upper)
    for m in markers:
        staged = staged.withColumn(f"_in_{m}", F.last(F.col(m), ignorenulls=True).over(w_in))

    # Last marker of every block, then the last one of all earlier blocks.
    rank = F.struct(*order_by)
    per_block = staged.groupBy(*keys, blk).agg(
        *[F.max_by(F.col(m), F.when(F.col(m).isNotNull(), rank)).alias(f"_b_{m}") for m in markers])
    w_blocks = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, blk, *[F.last(F.col(f"_b_{m}"), ignorenulls=True).over(w_blocks)
                                           .alias(f"_c_{m}") for m in markers])
    out = (_join_null_safe(staged, carry, [*keys, blk], "left") if null_keys
           else staged.join(carry, [*keys, blk], "left"))
    for m in markers:
        out = out.withColumn(f"{m}{suffix}", F.coalesce(F.col(f"_in_{m}"), F.col(f"_c_{m}")))
    return out.drop(blk, *[f"_in_{m}" for m in markers], *[f"_c_{m}" for m in markers])


def blocked_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block_col: Column,
                       name: str = "row_number") -> DataFrame:
    """Position 1..n of every row within its key, ordered by `order`.

    `block_col` must be non-decreasing along `order` (e.g. the hour of the
    first order column); rows are numbered inside (key, block) and shifted by
    the number of rows in the key's earlier blocks.
    """
    keys = list(keys)
    blk = "_blk"
    staged = df.withColumn(blk, block_col)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    local = F.row_number().over(Window.partitionBy(*keys, blk).orderBy(*order_cols))
    staged = staged.withColumn("_local", local)
    counts = staged.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_n"))
    w_blocks = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, blk, F.coalesce(F.sum("_n").over(w_blocks), F.lit(0)).alias("_offset"))
    return (_join_null_safe(staged, offsets, [*keys, blk], "inner")
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop(blk, "_local", "_offset"))


def global_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Positions 1..n over the whole frame in `order`, without moving all rows into one task.

    Rows are range-partitioned on the order, numbered inside each range, and
    shifted by the row counts of the earlier ranges (one row per range). Range bounds are
    sampled anew each time rows are partitioned, so the partitioned rows are kept in the
    shared checkpoint folder and counted and numbered from there.
    """
    checkpoint_root(df.sparkSession)  # raises where no folder is set
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    ranged = ranged.withColumn("_local", local)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_part", "_local", "_offset"))


# Largest n served by a single-task top-N merge; larger requests number rows by ranges.
TOP_N_LIMIT = 10_000


def first_positions(df: DataFrame, order: Sequence[Column | str], n: int | None,
                    name: str = "position") -> DataFrame:
    """The first n rows (all rows when n is None) in `order`, with positions from 1."""
    if n is not None and n <= TOP_N_LIMIT:
        return small_positions(df, order, n, name)
    ranked = global_positions(df, order, name)
    return ranked if n is None else ranked.where(F.col(name) <= n)


def small_positions(df: DataFrame, order: Sequence[Column | str], n: int, name: str = "position") -> DataFrame:
    """The first n rows in `order` with positions 1..n; n is a small request size (a top-N)."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    top = df.orderBy(*order_cols).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
