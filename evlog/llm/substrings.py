"""Removal of long word sequences that an earlier text already has.

The texts' windows of `window` words are compared by way of anchors, the smallest hash among the
short word sequences inside. Neighbouring windows with one anchor form a path:

1. A path whose anchor occurs once in the corpus repeats nothing. One aggregation finds
   these; they are the bulk of a corpus and go no further.
2. Equal paths compact to the one with the smallest coordinates (document, word). A path
   that is alone with its anchor is settled as a whole.
3. Where an anchor has several paths, texts agree in part. The windows of these paths compact
   one by one.

Every window then has the coordinates of its first occurrence, and is a repeat anywhere else.
Each step is an aggregation that begins before the shuffle, or a join on doc_id, so no key
gathers its rows in one task, however often a passage occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.llm.passages import among, first_paths, lone_paths
from evlog.llm.sequences import (SPACED, covered, find_words, ranges, running_sums, signed, stretch_hash,
                                 text_bytes, window_paths)
from evlog.llm.store import add_columns, stored, table, text_slices

ANCHOR = 4


def _read(batch: pa.RecordBatch, window: int):
    data, offsets = text_bytes(batch.column("text"))
    words = find_words(data, offsets, SPACED)
    return data, offsets, words, window_paths(words.hashes, words.offsets, window, ANCHOR)


def _word_paths(window: int):
    def read(batch: pa.RecordBatch):
        _, _, words, paths = _read(batch, window)
        return words.offsets, paths
    return read


def _first_edges(marked: DataFrame, window: int) -> DataFrame:
    """Per document, in `_first`, the windows of branching paths that no earlier place has."""
    def edges(batches):
        for batch in text_slices(batches):
            _, _, words, paths = _read(batch, window)
            left = np.flatnonzero(among(batch, "_branching", paths.text, paths.first - words.offsets[paths.text]))
            count = paths.last[left] - paths.first[left] + 1
            at, text = ranges(paths.first[left], count), np.repeat(paths.text[left], count)
            yield pa.RecordBatch.from_arrays(
                [signed(np.repeat(paths.anchor[left], count)), signed(stretch_hash(running_sums(words.hashes), at, at + window)),
                 batch.column("doc_id").take(pa.array(text)), pa.array(at - words.offsets[text], pa.int32())],
                names=["anchor", "edge", "doc_id", "start"])

    rows = marked.mapInArrow(edges, "anchor long, edge long, doc_id long, start int")
    first = rows.groupBy("anchor", "edge").agg(F.min(F.struct("doc_id", "start")).alias("at"))
    return first.groupBy("at.doc_id").agg(F.collect_list("at.start").alias("_first"))


def cut_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """The documents without the words of every `window`-word sequence that starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one. Words are
    runs of bytes between ASCII white space. What is a repeat is judged on the given texts,
    not on what is left of them. The text keeps its other words and the white space after
    them; n_words and n_removed are added (columns of these names are replaced).

    A null or empty text has no words and comes back empty. Rows without doc_id are returned
    unchanged and make no other row a repeat. Rows that share a doc_id count as one document,
    so equal ones stay equal.
    """
    read = _word_paths(window)
    lone = stored(lone_paths(documents.where("doc_id is not null"), read), "word-paths")
    marked = documents.join(lone, "doc_id", "left")
    branches = F.col("paths") > 1
    paths = first_paths(marked, read).groupBy("doc_id").agg(
        F.collect_list(F.when(~branches, F.col("start"))).alias("_whole"), F.collect_list(F.when(branches, F.col("start"))).alias("_branching"))
    marked = marked.join(paths, "doc_id", "left")
    marked = marked.join(_first_edges(marked, window), "doc_id", "left")

    def cut(batch: pa.RecordBatch) -> dict:
        data, offsets, words, paths = _read(batch, window)
        rel = paths.first - words.offsets[paths.text]
        left = np.flatnonzero(~among(batch, "_lone", paths.text, rel) & ~among(batch, "_whole", paths.text, rel)
                              & batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)[paths.text])
        count = paths.last[left] - paths.first[left] + 1
        at, text = ranges(paths.first[left], count), np.repeat(paths.text[left], count)
        again = at[~among(batch, "_first", text, at - words.offsets[text])]
        gone = covered(again, again + window, len(words.start))
        drop = covered(words.start[gone], np.r_[words.start[1:], len(data)][gone], len(data)) if gone.any() else np.zeros(len(data), bool)
        # The white space before a text's first word belongs to no word, and a text ends where the next begins.
        tail = np.flatnonzero(gone & np.isin(np.arange(1, len(gone) + 1), words.offsets[1:]))
        text_of = np.searchsorted(words.offsets, tail, side="right") - 1
        for word, end in zip(tail.tolist(), offsets[text_of + 1].tolist()):
            drop[end:words.start[word + 1] if word + 1 < len(words.start) else len(data)] = False
        sizes = np.r_[0, np.cumsum(~drop)][offsets].astype(np.int32)
        removed = np.r_[0, np.cumsum(gone)]
        return {"text": pa.StringArray.from_buffers(len(batch), pa.py_buffer(sizes), pa.py_buffer(data[~drop])),
                "n_words": np.diff(words.offsets), "n_removed": np.diff(removed[words.offsets])}

    return add_columns(marked, cut, "text string, n_words long, n_removed long", drop=("_lone", "_whole", "_branching", "_first"))


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many words are repeats of earlier text, and the SHA-256 of the words that stay."""
    kept = cut_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
