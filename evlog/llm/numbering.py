"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks that the rows of one group are numbered in.
BLOCKS = 64


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, in no particular order, as column `name`.

    A group is cut into blocks by a hash of the `order` columns, which tell its rows apart.
    Rows are numbered within their block; the sizes of the blocks before it are added. `group`
    must have few values (thousands), since one row per group and block is broadcast.
    """
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(BLOCKS)))
    sizes = rows.groupBy(group, "_block").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order))
    return (rows.withColumn("_within", within).join(F.broadcast(starts), [group, "_block"])
            .withColumn(name, F.col("_start") + F.col("_within") - 1).drop("_block", "_within", "_start"))
