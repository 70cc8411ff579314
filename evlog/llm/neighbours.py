"""Approximate nearest neighbours by the order in which vectors see a set of pivots.

Vectors that lie close together rank the same pivots first. Every vector is posted in the inverted
files of its nearest pivots, with its rank of each pivot. A query looks into the files of the pivots
nearest to it, orders what it finds by footrule distance (the sum of all differences in rank) and
computes the inner product for the best of each file.

The largest inner product is not the smallest angle when lengths differ. One more coordinate gives
all indexed vectors the same length and leaves products with queries, which have zero there, as they were.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evlog.llm.store import stored, table

#: Vectors that serve as pivots (256 at most: a rank is one byte), files a vector is posted in, files a query reads.
PIVOTS, POSTED, PROBED = 256, 4, 64
#: Of what a query finds in a file this part is compared in full, and so many at least.
RERANKED, LEAST = 0.15, 48
#: Postings and queries that meet in one group of rows at most.
POSTINGS, QUERIES = 50_000, 4096


class Pivots(NamedTuple):
    vectors: np.ndarray  # pivot x dimension, the added one last
    length: float        # of the longest indexed vector

    def ranks(self, x: np.ndarray, queries: bool) -> np.ndarray:
        """vector x pivot: how many pivots are nearer."""
        rest = np.zeros(len(x)) if queries else np.sqrt(np.maximum(self.length ** 2 - (x * x).sum(axis=1), 0))
        order = np.argsort(-(np.c_[x, rest] @ self.vectors.T), axis=1, kind="stable")
        ranks = np.empty(order.shape, np.uint8)
        np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.uint8)[None], axis=1)
        return ranks


def sound(embedding: Column) -> Column:
    """Vectors with a direction: every number finite, some number not zero."""
    return F.coalesce(F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
                      & F.exists(embedding, lambda v: v != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors in double precision; shorter ones end in zeros."""
    length = pc.list_value_length(column).to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else pc.list_value_length(column).to_numpy()
    out = np.zeros((len(column), dims))
    flat = pc.list_flatten(column)
    out[np.arange(dims) < length[:, None]] = flat.to_numpy(zero_copy_only=False) if isinstance(flat, pa.Array) else flat.to_numpy()
    return out


def _ranked(vectors: DataFrame, pivots: Pivots, queries: bool) -> DataFrame:
    """Adds `ranks`, one byte per pivot, and `pivots`, the files that a vector is posted in or a query reads."""
    dims, files = pivots.vectors.shape[1] - 1, PROBED if queries else POSTED

    def add(batches):
        for batch in batches:
            ranks = pivots.ranks(matrix(batch.column("embedding"), dims), queries)
            near = np.argsort(ranks, axis=1, kind="stable")[:, :files].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([r.tobytes() for r in ranks], pa.binary()), pa.array(list(near), pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "ranks", "pivots"])

    new = (F.lit(None).cast("binary").alias("ranks"), F.lit(None).cast("array<int>").alias("pivots"))
    return vectors.mapInArrow(add, vectors.select("*", *new).schema)


def search_group(postings: pa.Table, queries: pa.Table, dims: int, wanted: int) -> pa.Table:
    """The best `wanted` neighbours of every query among some postings, copies of vectors included."""
    def bytes_of(t: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(t.column("ranks").to_pylist()), np.uint8).reshape(len(t), -1)

    if not len(postings) or not len(queries):
        return pa.table({"vector": pa.array([], pa.string()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    postings = postings.sort_by("pivot")
    ranks, asked = bytes_of(postings), bytes_of(queries)
    x, y = matrix(postings.column("embedding"), dims), matrix(queries.column("embedding"), dims)
    pivot, first = postings.column("pivot").to_numpy(), postings.column("first").to_numpy()
    files, begin = np.unique(pivot, return_index=True)
    #: Of a vector that a query finds in several files only the one of its nearest pivot counts.
    nearer = np.argsort(ranks, axis=1, kind="stable")[:, :POSTED]
    before = np.take_along_axis(ranks, nearer, axis=1) < ranks[np.arange(len(ranks)), pivot][:, None]
    members, out = postings.column("members").to_pylist(), []
    for i in range(len(queries)):
        probed = asked[i] < PROBED
        rows, scores = [], []
        for file, a, b in zip(files.tolist(), begin.tolist(), [*begin[1:].tolist(), len(pivot)]):
            if not probed[file]:
                continue
            at = a + np.flatnonzero(~(probed[nearer[a:b]] & before[a:b]).any(axis=1))
            best = max(LEAST, int(RERANKED * len(at)))
            if len(at) > best:
                seen = ranks[at]
                footrule = (np.maximum(seen, asked[i]) - np.minimum(seen, asked[i])).sum(axis=1, dtype=np.uint16)
                at = at[np.argpartition(footrule, best)[:best]]
            rows.append(at)
            scores.append(x[at] @ y[i])
        if not rows:
            continue
        rows, scores = np.concatenate(rows), np.concatenate(scores)
        top = np.lexsort([first[rows], -scores])[:wanted]
        found = sorted((-scores[t], v) for t in top for v in members[rows[t]])[:wanted]
        out.append((i, [v for _, v in found], [-s for s, _ in found]))
    size = [len(o[1]) for o in out]
    return pa.table({"vector": queries.column("vector").take(pa.array(np.repeat([o[0] for o in out], size).astype(np.int64))),
                     "vec_id": pa.array([v for o in out for v in o[1]], pa.int64()), "score": pa.array([s for o in out for s in o[2]], pa.float64())})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k vectors with the largest inner product found for each query.

    Both tables have vec_id and embedding. A vector isn't its own neighbour; ties go to the smaller
    vec_id. Vectors that are null, zero or hold null or non-finite numbers take no part, nor do rows
    without vec_id. Shorter vectors count as if they ended in zeros. Repeated rows count once.
    """
    spark = vectors.sparkSession
    name = F.concat_ws(" ", *(F.xxhash64(F.lit(seed), "embedding") for seed in (1, 2))).alias("vector")
    usable, asked = (df.where(sound(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding", name) for df in (vectors, queries))
    # Equal vectors are one; its smallest ids are all that a result can show.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    one = usable.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("vector").agg(
        F.first("embedding").alias("embedding"), F.min("vec_id").alias("first"), F.sort_array(F.collect_set("vec_id")).alias("members"))
    one = stored(one, "distinct-vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, v: total + v.cast("double") * v))
    dims, longest, count = one.agg(F.max(F.size("embedding")), F.max(length), F.count("*")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], result)
    picked = one.orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).select("embedding").toArrow()
    heads = matrix(picked.column("embedding"), dims)
    pivots = Pivots(np.c_[heads, np.sqrt(np.maximum(longest ** 2 - (heads ** 2).sum(axis=1), 0))], longest)

    index = _ranked(one, pivots, False).withColumn("pivot", F.explode("pivots")).drop("pivots")
    index = stored(index, "inverted-files")
    share = min(POSTINGS, POSTED * count // spark.sparkContext.defaultParallelism + 1)
    groups, filled, rows = 0, 0, []  # a large file has groups of its own, small ones share one
    for pivot, n in sorted(index.groupBy("pivot").count().collect()):
        parts = -(-n // share)
        if filled + n > share:
            groups, filled = groups + 1, 0
        rows.append((pivot, groups, parts))
        groups, filled = groups + parts - 1, (filled + n if parts == 1 else share)
    files = F.broadcast(spark.createDataFrame(rows, "pivot int, begin int, parts int"))  # one row per pivot

    questions = stored(_ranked(asked.groupBy("vector").agg(F.first("embedding").alias("embedding")), pivots, True), "vector-queries")
    blocks = questions.count() // QUERIES + 1
    hashed = F.xxhash64("vector")
    posted = index.join(files, "pivot").withColumn("group", (F.col("begin") + F.pmod(hashed, F.col("parts"))).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select("group", "block", "pivot", "first", "embedding", "ranks", "members")
    reading = questions.withColumn("pivot", F.explode("pivots")).select("vector", "pivot").join(files, "pivot").select(
        "vector", F.explode(F.sequence(F.col("begin"), F.col("begin") + F.col("parts") - 1)).alias("group")).distinct()
    reading = reading.join(questions.drop("pivots"), "vector").withColumn("block", F.pmod(hashed, F.lit(blocks)).cast("int"))
    found = posted.groupBy("group", "block").cogroup(reading.groupBy("group", "block")).applyInArrow(
        lambda a, b: search_group(a, b, dims, k + 1), "vector string, vec_id long, score double")
    best = Window.partitionBy("vector").orderBy(F.desc("score"), "vec_id")
    top = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("top"))
    others = F.slice(F.filter("top", lambda t: t["vec_id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("vec_id").alias("query_id"), "vector").distinct().join(top, "vector").select("query_id", F.posexplode(others).alias("at", "t"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "t.vec_id", "t.score"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of one vector in twenty."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
