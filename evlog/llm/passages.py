"""Where passages of a corpus occur first: the steps that both searches for repeats begin with.

The texts are shuffled once. Every later step joins its small result with the same exchange of
the texts and computes hashes anew, which costs less than to move them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlog.llm.sequences import Paths, signed
from evlog.llm.store import listed, text_slices


def among(batch: pa.RecordBatch, column: str, text: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which (text, start) pairs the list column of the batch names."""
    row, value = listed(batch.column(column))
    return np.isin((text << 40) | start, (row.astype(np.int64) << 40) | value)


def lone_paths(documents: DataFrame, read: Callable[[pa.RecordBatch], tuple[np.ndarray, Paths]]) -> DataFrame:
    """Per document, in `_lone`, the starts of the paths whose anchor occurs nowhere else.

    `read` gives a batch's text offsets and paths. Windows of such a path occur once in the
    corpus. Anchors are counted before and after the shuffle, so a frequent one is no burden.
    """
    def anchors(batches):
        for batch in text_slices(batches):
            offsets, paths = read(batch)
            yield pa.RecordBatch.from_arrays(
                [signed(paths.anchor), batch.column("doc_id").take(pa.array(paths.text)),
                 pa.array(paths.first - offsets[paths.text], pa.int32())], names=["anchor", "doc_id", "start"])

    rows = documents.select("doc_id", "text").mapInArrow(anchors, "anchor long, doc_id long, start int")
    once = rows.groupBy("anchor").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"),
                                      F.min("start").alias("start")).where("n = 1")
    return once.groupBy("doc_id").agg(F.collect_list("start").alias("_lone"))


def first_paths(marked: DataFrame, read: Callable[[pa.RecordBatch], tuple[np.ndarray, Paths]]) -> DataFrame:
    """The first occurrence of every distinct path whose anchor occurs again.

    `marked` are documents with the `_lone` lists. Returns anchor, doc_id, start, n (how often
    the path occurs) and paths (how many distinct ones its anchor has).
    """
    def others(batches):
        for batch in text_slices(batches):
            offsets, paths = read(batch)
            start = paths.first - offsets[paths.text]
            known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            left = np.flatnonzero(known[paths.text] & ~among(batch, "_lone", paths.text, start))
            yield pa.RecordBatch.from_arrays(
                [signed(paths.anchor[left]), signed(paths.path[left]), batch.column("doc_id").take(pa.array(paths.text[left])),
                 pa.array(start[left], pa.int32())], names=["anchor", "path", "doc_id", "start"])

    rows = marked.mapInArrow(others, "anchor long, path long, doc_id long, start int")
    distinct = rows.groupBy("anchor", "path").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("at"))
    distinct = distinct.select("anchor", "n", "at.doc_id", "at.start")
    return distinct.join(distinct.groupBy("anchor").agg(F.count("*").alias("paths")), "anchor")
