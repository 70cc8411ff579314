"""Even shards that keep linked documents together: balanced label propagation.

Documents with one `link` value are neighbours. All begin in a shard that their id picks. In
each round the shards count their members of every link, and a document wants to go where most
of its neighbours are. How many may enter a shard is limited by its capacity for linked documents
and by what leaves it at the same time; the quotas come from a shard x shard table of wishes. At
the end documents without neighbours move first to make all shards equally large, so few links
are cut.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.llm.numbering import numbered
from evlog.llm.store import stored, table


def quotas(wishes: np.ndarray, sizes: np.ndarray, capacity: float) -> np.ndarray:
    """Which share of the documents that want to enter each shard may do so.

    wishes[i, j] documents want to go from i to j. A shard has the room it has left, and that
    of the documents that leave it.
    """
    entering = np.maximum(wishes.sum(axis=0), 1)
    share = np.ones(len(sizes))
    for _ in range(50):
        leaving = wishes @ share
        share = np.clip((capacity - sizes + leaving) / entering, 0, 1)
    return share


def _by_shard(values: np.ndarray, shard: Column) -> Column:
    return F.element_at(F.array(*(F.lit(v.item()) for v in values)), shard + 1)


def _counts(rows: DataFrame, column: str, shards: int) -> np.ndarray:
    found = np.zeros(shards, np.int64)
    for r in rows.groupBy(column).count().where(F.col(column).isNotNull()).collect():
        found[r[column]] = r["count"]
    return found


def _level(rows: DataFrame, shards: int) -> DataFrame:
    """Move as few rows as needed for sizes at most one apart, those without a link first."""
    free = F.col("link").isNull().cast("int")
    rows = numbered(rows.withColumn("_kind", F.col("shard") * 2 + free), "_kind", ["doc_id", "text_crc32", "size"], "_number")
    rows = stored(rows, "shards-numbered")
    kinds = _counts(rows, "_kind", 2 * shards).reshape(shards, 2)
    sizes = kinds.sum(axis=1)
    total = int(sizes.sum())
    target = np.full(shards, total // shards)
    target[np.argsort(-sizes, kind="stable")[:total % shards]] += 1
    surplus = np.maximum(sizes - target, 0)
    order = F.col("_number") + F.when(free == 1, 0).otherwise(_by_shard(kinds[:, 1], F.col("shard")))
    mover = _by_shard(np.cumsum(surplus) - surplus, F.col("shard")) + order
    to = F.lit(None).cast("int")
    for shard, end in reversed(list(enumerate(np.cumsum(np.maximum(target - sizes, 0)).tolist()))):
        to = F.when(mover < end, shard).otherwise(to)
    return rows.withColumn("shard", F.when(order < _by_shard(surplus, F.col("shard")), to).otherwise(F.col("shard"))).drop("_kind", "_number")


def shard_documents(rows: DataFrame, shards: int = 8, rounds: int = 6) -> DataFrame:
    """Adds shard and slot (gapless from 0 in each shard) to rows of doc_id, size, text_crc32 and link.

    Shards differ by one row at most. Rows with a null link have no neighbours. A link with
    more rows than a shard holds is spread over several. Null and repeated ids are rows like
    any other.
    """
    state = stored(rows.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")), "shards")
    capacity = state.count() / shards
    for number in range(rounds):
        votes = state.where("link is not null").groupBy("link", "shard").agg(F.count("*").alias("n"))
        best = votes.groupBy("link").agg(F.sum("n").alias("_members"), F.max_by("shard", F.struct("n", F.xxhash64("link", "shard"))).alias("_wish"))
        alone = state.where("link is null").select("*", F.lit(None).cast("long").alias("_members"), F.lit(None).cast("int").alias("_wish"))
        wished = stored(state.join(best, "link").unionByName(alone), "shards-wished")
        wishes = np.zeros((shards, shards))
        for r in wished.where("_wish != shard").groupBy("shard", "_wish").count().collect():
            wishes[r["shard"], r["_wish"]] = r["count"]
        if not wishes.any():
            break
        share = quotas(wishes, _counts(wished.where("link is not null"), "shard", shards), capacity)
        # Neighbours draw one lot and stay together, unless they would fill a good part of a shard.
        lot = F.when(F.col("_members") > capacity / 8, F.xxhash64("doc_id")).otherwise(F.xxhash64("link"))
        draw = F.pmod(F.xxhash64(lot, F.lit(number)), F.lit(1 << 20)) / (1 << 20)
        goes = F.col("_wish").isNotNull() & (draw < _by_shard(share, F.coalesce(F.col("_wish"), F.lit(0))))
        state = wished.withColumn("shard", F.when(goes, F.col("_wish")).otherwise(F.col("shard"))).drop("_wish", "_members")
    return numbered(_level(state, shards), "shard", ["doc_id", "text_crc32", "size"], "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, with equal texts side by side where they fit."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("hash"))
    same = rows.groupBy("hash", "text_crc32", "size").agg(F.count("*").alias("n")).where("n > 1").select(
        "hash", "text_crc32", "size", F.struct("hash", "text_crc32", "size").alias("link"))
    linked = rows.join(same, ["hash", "text_crc32", "size"], "left").drop("hash")
    return shard_documents(linked).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                          F.lit(None).cast("int").alias("grown_shard"))
