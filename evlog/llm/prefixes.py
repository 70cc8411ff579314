"""Prefix tree of conversations: how many share their first turns, and what caching those would save.

A turn becomes a number (126 hash bits), a conversation a row of numbers. Equal rows are one row
with a count. Spark sorts the rows into ranges. Within a range rows are a matrix, padded and taken
a few turns at a time: a lexicographic sort orders it, and the columns in which a row differs from
the one before, accumulated from left to right, mark where tree nodes begin. One segmented
reduction per depth then sums up every node.

Nodes on the path of a range's first or last row may go on in the next range. They leave the range
as partial sums under a name of their path and are added up there; all others are complete.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evlog.llm.store import stored

#: Turns of all rows that a range should hold, and turns that are sorted at once.
RANGE_TURNS, WIDTH = 200_000, 8
#: Characters of a text that order turns of the same number and role.
TIE = 32

_FOUND = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, path string, "
          "node binary, parent binary, range int, slot int, parent_slot int")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (a name of the whole turn sequence), ids and sizes of its turns, for every conversation.

    Turns are ordered by number (null first), then role, then the text's first characters and a
    hash of it. Null roles and texts are empty. Rows without conv_id belong to no conversation.
    `conversations` lists ids that may have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = [F.shiftrightunsigned(F.xxhash64(F.lit(seed), role, text), 1) for seed in (1, 2)]
    turn = F.struct(F.col("turn"), role.alias("role"), F.substring(text, 1, TIE).alias("start"), name[0].alias("a"), name[1].alias("b"), F.length(text).alias("size"))
    rows = turns.where("conv_id is not null").select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    listed_ = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    ids = F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"])))
    return listed_.select("conv_id", ids.alias("ids"), F.transform("t", lambda t: t["size"]).alias("sizes")).select(
        "conv_id", F.md5(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("path"), "ids", "sizes")


def order_rows(ids: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lexicographic order of different rows, and how many turns each shares with the one before (the first: none).

    Row i has the turns begin[i] to begin[i] + length[i] of `ids`, which holds two numbers a turn.
    """
    n = len(length)
    order, shared = np.arange(n), np.zeros(n, np.int64)
    group = np.zeros(n, np.int64)  # rows with the same number are equal so far
    place, done = np.arange(n), 0
    while len(place) > 1:
        rows = order[place]
        column = done + np.arange(WIDTH)
        there = column < length[rows, None]
        matrix = np.where(there[:, :, None], ids[np.where(there, begin[rows, None] + column, 0)], -1).reshape(len(rows), 2 * WIDTH)
        sorted_ = np.lexsort([*matrix.T[::-1], group[place]])
        order[place], matrix = rows[sorted_], matrix[sorted_]
        differs = (matrix[1:] != matrix[:-1]).reshape(-1, WIDTH, 2).any(axis=2)
        starts = np.logical_or.accumulate(differs, axis=1)
        same = group[place][1:] == group[place][:-1]
        shared[place[1:][same]] = done + (~starts[same]).sum(axis=1)
        split = np.r_[True, ~same | starts[:, -1]]
        group[place] = place[split][np.cumsum(split) - 1]
        twin = np.r_[~split[1:], False] | ~split
        place, done = place[twin], done + WIDTH
    return order, shared


def _common(row: np.ndarray, other: np.ndarray | None) -> int:
    """Turns that two rows have in common from the start; -1 without another row."""
    if other is None:
        return -1
    n = min(len(row), len(other))
    return int(np.logical_and.accumulate((row[:n] == other[:n]).all(axis=1)).sum())


def _names(row: np.ndarray) -> list[bytes]:
    """A name for each prefix of a row."""
    digest, out = md5(), []
    for turn in [b"", *(t.tobytes() for t in row)]:
        digest.update(turn)
        out.append(digest.digest())
    return out


def range_nodes(number: int, rows: pa.Table, before: np.ndarray | None, after: np.ndarray | None) -> pa.Table:
    """All nodes of one range of rows, given the rows next to it."""
    ids, size = (pc.list_flatten(rows.column(c)).to_numpy() for c in ("ids", "sizes"))
    ids, size = ids.reshape(-1, 2), np.r_[0, np.cumsum(size, dtype=np.int64)]
    length = pc.list_value_length(rows.column("sizes")).to_numpy().astype(np.int64)
    begin = np.cumsum(length) - length
    order, shared = order_rows(ids, begin, length)
    begin, length = begin[order], length[order]
    copies, first = (rows.column(c).to_numpy()[order] for c in ("copies", "first"))
    path = rows.column("path").combine_chunks().take(pa.array(order))
    ends = [ids[b:b + n] for b, n in ((begin[0], length[0]), (begin[-1], length[-1]))]
    names = [_names(e) for e in ends]
    # `new` is the last depth at which a row has the node of the row before it, over all ranges; `shared` within this one.
    new = shared.copy()
    shared[0], new[0] = -1, _common(ends[0], before)
    leaf = np.r_[shared[1:], _common(ends[1], after)] < length
    total = size[begin + length]
    out, above = [], None
    for depth in range(int(length.max()) + 1):
        at = np.flatnonzero(length >= depth)
        start = np.flatnonzero(shared[at] < depth)
        top = at[start]
        add = lambda values: np.add.reduceat(values.astype(np.int64), start)
        own = begin[at] + max(depth - 1, 0)
        fresh = begin[at] + np.minimum(np.maximum(new[at], depth - 1), length[at]).clip(0)
        conv = np.minimum.reduceat(first[at], start)
        saved = add(copies[at] * (total[at] - size[own]) - (total[at] - size[fresh]))
        last = len(top) - 1
        slot = np.full(len(top), -1)
        if length[-1] >= depth:
            slot[last] = 2 * depth + 1
        if length[0] >= depth:
            slot[0] = 2 * depth
        node = [None] * len(top)
        parent = [None] * len(top)
        for i in {0, last}:
            if slot[i] >= 0:
                node[i] = names[slot[i] & 1][depth]
                parent[i] = names[slot[i] & 1][depth - 1] if depth else None
        if above is None:
            parent_conv, parent_slot = np.full(len(top), -1), np.full(len(top), -1)
        else:
            up = np.searchsorted(above[0], top, side="right") - 1
            parent_conv, parent_slot = above[1][up], above[2][up]
        out.append(pa.table({
            "depth": np.full(len(top), depth), "conv_id": conv, "parent_conv_id": pa.array(parent_conv, mask=np.full(len(top), depth == 0)),
            "n_convs": add(copies[at]), "n_children": add((new[at] <= depth) & (depth < length[at])), "n_leaves": add(leaf[at]),
            "saved_tokens": saved, "path": pc.if_else(pa.array(length[top] == depth), path.take(pa.array(top)), None), "node": pa.array(node, pa.binary()),
            "parent": pa.array(parent, pa.binary()), "range": np.full(len(top), number, np.int32), "slot": slot.astype(np.int32),
            "parent_slot": parent_slot.astype(np.int32)}))
        above = top, conv, slot
    return pa.concat_tables(out)


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    `paths` comes from `conversation_paths`. conv_id is the smallest conversation that begins with
    the sequence and parent_conv_id that of the sequence without its last turn (null at the root);
    n_convs counts the conversations, n_children the sequences one turn longer, n_leaves those
    below that nobody continues, the node itself included. saved_tokens adds up, over the node and
    all below it, the last turn's characters times the conversations after the first: what a cache
    of prefixes saves. `path` names the sequence where some conversation ends with it. Without
    conversations there are no nodes.
    """
    spark = paths.sparkSession
    rows = paths.groupBy("path").agg(F.first("ids").alias("ids"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("first"), F.count("*").alias("copies"))
    rows = stored(rows, "paths")
    turns = rows.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = max(turns // RANGE_TURNS + 1, spark.sparkContext.defaultParallelism)
    sorted_ = stored(rows.repartitionByRange(ranges, "ids").withColumn("range", F.spark_partition_id()), "path-ranges")
    by_range = Window.orderBy("range")
    ends = sorted_.groupBy("range").agg(F.min("ids").alias("low"), F.max("ids").alias("high")).select(
        "range", F.lag("high").over(by_range).alias("before"), F.lead("low").over(by_range).alias("after"))

    def reduce(rows: pa.Table, ends: pa.Table) -> pa.Table:
        before, after = (None if (v := ends.column(c)[0].as_py()) is None else np.array(v, np.int64).reshape(-1, 2) for c in ("before", "after"))
        return range_nodes(rows.column("range")[0].as_py(), rows, before, after)

    found = stored(sorted_.groupBy("range").cogroup(ends.groupBy("range")).applyInArrow(reduce, _FOUND), "path-nodes")
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "path"]
    edge = found.where("node is not null")
    whole = edge.groupBy("node").agg(F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent"),
                                     *(F.sum(c).alias(c) for c in columns[3:7]), F.max("path").alias("path"))
    known = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    above = edge.join(whole.select("node", F.col("conv_id").alias("known")), "node").select("range", F.col("slot").alias("parent_slot"), "known")
    inner = found.where("node is null")
    return (inner.where("parent_slot < 0").select(columns)
            .union(inner.where("parent_slot >= 0").drop("parent_conv_id").join(above, ["range", "parent_slot"]).withColumnRenamed("known", "parent_conv_id").select(columns))
            .union(whole.join(known, "parent", "left").select(columns)))
