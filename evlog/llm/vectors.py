"""Near-duplicate vectors by cross-polytope hashing.

A random rotation (three rounds of sign flips and a fast Hadamard transform) takes a vector near
some corner of the cross-polytope, its largest coordinate with its sign. Vectors at a small angle
mostly share that corner. A bucket joins the corners of several rotations; each table also probes
the buckets one runner-up corner away. Vectors that meet in a bucket are compared by cosine in
double precision, so every reported link is a true one.

Buckets of any size are compared in blocks, pairs of links are counted where their vectors first
meet, and only counts and one link per vector and block leave a task.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.llm.graph import components
from evlog.llm.store import stored, table

#: Vectors of one bucket that are compared at once, and rows that a task takes in.
BLOCK, PART = 1024, 8192


def rotate(x: np.ndarray, seed: list[int]) -> np.ndarray:
    """Pseudo-random rotation of the rows, whose length is a power of two."""
    n = x.shape[1]
    for round_ in range(3):
        x = x * (np.random.default_rng([*seed, round_]).integers(0, 2, n) * 2 - 1)
        step = 1
        while step < n:
            x = x.reshape(len(x), -1, 2, step)
            x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2)
            step *= 2
        x = x.reshape(len(x), n) / np.sqrt(n)
    return x


def bucket_keys(x: np.ndarray, tables: int, functions: int) -> np.ndarray:
    """row x table x (1 + functions): the home bucket, then those with one runner-up corner."""
    wide = np.zeros((len(x), 1 << max(x.shape[1] - 1, 1).bit_length()))
    wide[:, :x.shape[1]] = x
    rows, out = np.arange(len(x)), np.zeros((len(x), tables, 1 + functions), np.int64)
    for t in range(tables):
        corners = []
        for f in range(functions):
            turned = rotate(wide, [t, f])
            size = np.abs(turned)
            order = np.argpartition(-size, 1, axis=1)[:, :2]
            swap = size[rows, order[:, 0]] < size[rows, order[:, 1]]
            order[swap] = order[swap][:, ::-1]
            corners.append(2 * order + (turned[rows[:, None], order] < 0))
        for probe in range(1 + functions):
            key = np.zeros(len(x), np.int64)
            for f in range(functions):
                key = key * (2 * wide.shape[1]) + corners[f][:, int(probe == f + 1)]
            out[:, t, probe] = key
    return out


def _first_meeting(keys: np.ndarray, a: np.ndarray, b: np.ndarray, tables: int, number: int, key: int) -> np.ndarray:
    """Which pairs (a, b) of rows share no bucket before this one."""
    kept = np.arange(len(a))
    for t in range(number):
        x, y = keys[a[kept], t], keys[b[kept], t]
        kept = kept[~(x[:, :, None] == y[:, None, :]).any(axis=(1, 2))]
        if not len(kept):
            return kept
    x, y = keys[a[kept], number], keys[b[kept], number]
    shared = np.where((x[:, :, None] == y[:, None, :]).any(axis=2), x, np.iinfo(np.int64).max)
    return kept[shared.min(axis=1) == key]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row that the pairs connect each row with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """n_links and component_id for every row of vec_id, embedding and label.

    Two vectors are linked when their labels are equal and the cosine is at least `least`;
    n_links counts a vector's links, component_id is the smallest vec_id that links lead to,
    itself included. Vectors that are null, empty, zero or hold a null or non-finite number link
    with nothing, nor do those without label or with another number of dimensions. Repeated
    rows of one vec_id count as one vector each. The search finds over nine in ten of the
    pairs just at the limit and nearly all closer ones.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    sound = F.coalesce(F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
                       & F.exists("embedding", lambda v: v != 0), F.lit(False))
    usable = vectors.where(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select("vec_id", "label", "embedding")
    # Copies are one vector with a weight.
    copies = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    dims, count = copies.agg(F.max(F.size("embedding")), F.count("*")).first()
    functions = max(2, round(log(max(count, 1) / 50) / log(2 * max(dims or 0, 2)))) if count else 2
    tables = ceil(2.3 / 0.72 ** functions)

    def hash_rows(batches):
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("embedding")], np.int64)
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                x = np.array(part.column("embedding").to_pylist(), np.float64)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                keys = bucket_keys(x, tables, functions)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("first", "copies", "label", "embedding")] + [pa.array(list(keys.reshape(len(x), -1)), pa.list_(pa.int64()))],
                    names=["first", "copies", "label", "embedding", "keys"])

    label = dict(usable.dtypes)["label"]
    hashed = stored(copies.mapInArrow(hash_rows, f"first long, copies long, label {label}, embedding {dict(usable.dtypes)['embedding']}, keys array<long>"), "vector-buckets")
    per_table = 1 + functions
    places = hashed.select("first", "label", F.size("embedding").alias("dims"), F.posexplode("keys").alias("at", "key")).select(
        "first", "label", "dims", F.floor(F.col("at") / per_table).cast("int").alias("table"), "key").distinct()
    bucket = ["label", "dims", "table", "key"]
    full = places.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    met = places.join(full, bucket).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    unit = met.select("first", "table", "key", "own", F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
                      (F.col("own") == F.col("other")).alias("inner"))
    unit = stored(unit, "vector-units")
    parts = max(1, unit.count() // PART)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("unit")
        first, unit_, table_, key, own_, weight = (rows.column(c).to_numpy() for c in ("first", "unit", "table", "key", "own", "copies"))
        keys = np.array(rows.column("keys").to_pylist(), np.int64).reshape(len(first), tables, per_table)
        embedding = rows.column("embedding").to_pylist()
        inner = rows.column("inner").to_numpy()
        cuts = np.r_[0, np.flatnonzero(np.diff(unit_)) + 1, len(unit_)].tolist()
        out: list[tuple[np.ndarray, ...]] = []
        for begin, end in zip(cuts, cuts[1:]):
            if end - begin < 2:
                continue
            x = np.array(embedding[begin:end], np.float64)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            near = np.triu(x @ x.T >= least, 1)
            if not inner[begin]:
                near &= own_[begin:end, None] != own_[None, begin:end]
            a, b = np.nonzero(near)
            if not len(a):
                continue
            new = _first_meeting(keys[begin:end], a, b, tables, int(table_[begin]), int(key[begin]))
            a, b, w, names = a[new], b[new], weight[begin:end], first[begin:end]
            links = np.bincount(a, w[b], end - begin) + np.bincount(b, w[a], end - begin)
            out.append((names, links.astype(np.int64), names[_roots(end - begin, a, b)]))
        columns = [np.concatenate([o[k] for o in out]) if out else np.zeros(0, np.int64) for k in range(3)]
        some = columns[1] > 0
        return pa.table({n: c[some] for n, c in zip(("node", "links", "to"), columns)})

    joined = unit.join(hashed.select("first", "copies", "embedding", "keys"), "first").withColumn("part", F.pmod("unit", F.lit(parts)))
    found = stored(joined.groupBy("part").applyInArrow(compare, "node long, links long, to long"), "vector-links")
    groups = components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (copies.select("label", "embedding", F.col("first").alias("node"), "copies").join(links, "node", "left").join(groups, "node", "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    usable_row = sound & F.col("vec_id").isNotNull()
    return (vectors.withColumn("_key", F.when(usable_row, F.col("embedding")))
            .join(classes.withColumnRenamed("embedding", "_key"), ["label", "_key"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest vec_id of each group is kept."""
    return linked_vectors(table(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
