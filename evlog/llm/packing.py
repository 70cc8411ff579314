"""Packing of tokenised documents into training sequences of one length.

Best-fit decreasing: the longest pieces first, each into the open sequence that it fills best.
Which sequence that is depends on lengths alone, so the packing is planned over the number of
pieces of each length, a table as long as a sequence however large the corpus. Sequences with
the same room left are one entry of the plan, and a segment tree over the room finds the
tightest fit in logarithmic time. Spark numbers the pieces of each length and joins them with
the plan, which gives every piece its sequence and place.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.llm.numbering import numbered
from evlog.llm.store import stored, table, text_slices

END_OF_TEXT = 2
#: How a text is split before byte-pair merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(ranks: bytes, added: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content (a base64 token and its id per line) and of texts that are one token as they stand."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens=dict(added))


class Room:
    """A segment tree that tells which amounts of room some open sequence has."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.any = [False] * (2 * self.leaves)

    def set(self, room: int, value: bool) -> None:
        i = room + self.leaves
        self.any[i] = value
        while i > 1:
            i //= 2
            self.any[i] = self.any[2 * i] or self.any[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """The least room that is at least `length`."""
        i = length + self.leaves
        while not self.any[i]:
            while i & 1:  # a right child: go on above
                i //= 2
                if i <= 1:
                    return None
            i += 1
        while i < self.leaves:
            i = 2 * i if self.any[2 * i] else 2 * i + 1
        return i - self.leaves


class Placement(NamedTuple):
    """Pieces number `rank` to rank + count - 1 of a length: `each` go into every sequence from `sequence` on."""

    length: int
    rank: int
    count: int
    sequence: int
    each: int
    offset: int


def plan(lengths: dict[int, int], capacity: int) -> list[Placement]:
    """Best-fit decreasing over the number of pieces of each length."""
    room, open_, placed, sequences = Room(capacity), {}, [], 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            space = room.tightest(length)
            if space is None:
                space = capacity
                each = capacity // length
                first, available = sequences, -(-left // each)
                sequences += available
            else:
                first, available = open_[space].pop()
                each = space // length
            # A sequence takes as many as fit: after one piece it is still the tightest fit for the next.
            full = min(available, left // each)
            parts = [(first, full, each)] if full else []
            if full < available and left > full * each:
                parts.append((first + full, 1, left - full * each))
            used = 0
            for begin, number, some in parts:
                placed.append(Placement(length, rank, number * some, begin, some, capacity - space))
                rank, left, used = rank + number * some, left - number * some, used + number
                open_.setdefault(space - some * length, []).append((begin, number))
                room.set(space - some * length, True)
            if used < available:
                open_.setdefault(space, []).append((first + used, available - used))
            room.set(space, bool(open_.get(space)))
    return placed


def tokenised(documents: DataFrame, ranks: bytes, added: tuple[tuple[str, int], ...], capacity: int) -> DataFrame:
    """Pieces of at most `capacity` tokens: doc_id, piece, start, length, ids_crc32.

    Each text ends with END_OF_TEXT. Only a longer one is cut, into full pieces but for the first.
    """
    def cut(batches):
        tokens = encoding(ranks, added)
        for batch in text_slices(batches):
            row, columns = [], ([], [], [], [])
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(tokens.encode_to_numpy(text, allowed_special="all"), END_OF_TEXT).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])) if len(ids) > capacity else [(0, (0, len(ids)))]:
                    row.append(i)
                    for column, value in zip(columns, (k, a, b - a, crc32(ids[a:b].tobytes()))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int32())), pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024) -> DataFrame:
    """Places every document's tokens in sequences of at most `capacity`: sequence_id and offset per piece.

    `tokenizer_dir` holds byte_bpe_50k.tiktoken and .json and defaults to the environment variable
    TOKENIZER_DIR. A null or empty text is its end token. Rows without doc_id and repeated
    rows are packed like any other.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.tiktoken", "rb") as file:
        ranks = file.read()
    with open(f"{path}.json", encoding="utf-8") as file:
        added = tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"])
    pieces = stored(tokenised(documents, ranks, added, capacity), "pieces")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    spark = documents.sparkSession
    places = spark.createDataFrame(plan(lengths, capacity) or [Placement(0, 0, 0, 0, 1, 0)],
                                   "length long, rank long, count long, sequence long, each long, first_offset long")
    ranked = numbered(pieces, "length", ["doc_id", "piece", "start", "ids_crc32"], "number").alias("p")
    step = F.col("number") - F.col("rank")
    return (ranked.join(F.broadcast(places), "length").where("number >= rank and number < rank + count")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
                    (F.col("first_offset") + step % F.col("each") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens: where each piece comes from and where it goes."""
    return pack(table(spark, data_dir, "documents"))
