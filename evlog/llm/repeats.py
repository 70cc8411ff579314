"""Maximal repeats of at least `shortest` bytes, and texts without them.

Equal windows of `shortest` bytes share an anchor (see `sequences.window_paths`), so the
search runs over small groups of passages instead of one suffix array of the corpus:

1. Passages whose anchor occurs once repeat nothing and leave at once.
2. Equal passages are counted. One that occurs twice is a repeat as a whole.
3. The distinct passages of each anchor go into an enhanced suffix array: suffixes in order,
   with the common prefix of neighbours. One scan with a stack turns it into the tree of
   common-prefix intervals. An interval whose occurrences are preceded by different bytes
   cannot be extended to the left: it is a maximal repeat, with all its occurrences.
4. An anchor with very many distinct passages (a line that much of the corpus holds) is not
   gathered in one task; its windows are counted by hash instead, which gives the same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.llm.passages import among, first_paths, lone_paths
from evlog.llm.sequences import (BYTE_VALUES, covered, ranges, running_sums, signed, stretch_hash, text_bytes,
                                 window_paths)
from evlog.llm.store import add_columns, listed, stored, table, text_slices

ANCHOR = 24
#: Text of places that are sorted together, how often that goes into a task, and most of it in a batch of rows.
SORTED_BYTES, GROUPS_A_TASK, BATCH_BYTES = 1 << 24, 8, 1 << 22
#: Bytes behind a window by which its places are sorted first, and how many times more are compared where these are equal.
COMPARED, WIDER = 256, 8
#: Corpus text per group of suffix arrays (its repeated passages are a part of that), and the most
#: distinct passages that one anchor may bring into a group.
GROUP_BYTES, MOST = 1 << 20, 4000


def _byte_paths(shortest: int):
    def read(batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column("text"))
        return offsets, window_paths(BYTE_VALUES[data], offsets, shortest, ANCHOR)
    return read


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[:mid] == b[:mid] else (low, mid - 1)
    return low


def prefix_intervals(common: list[int], shortest: int) -> Iterator[tuple[int, int, int]]:
    """(length, from, to) of all intervals of sorted suffixes that share a prefix.

    common[i] is the common prefix of suffixes i and i + 1; only lengths of at least
    `shortest` count.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common, 0]):
        begin = i
        while stack and stack[-1][0] > length:
            longer, begin = stack.pop()
            yield longer, begin, i + 1
        if length >= shortest and (not stack or stack[-1][0] < length):
            stack.append((length, begin))


def maximal_repeats(pieces: list[bytes], shortest: int) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Repeated strings of the pieces that no longer one contains everywhere, with (piece, position) of each occurrence.

    A piece's beginning counts as a byte of its own, since what stands before it isn't known.
    """
    sizes = np.array([len(p) for p in pieces])
    data, ends = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes)
    begins = ends - sizes
    at = ranges(begins, np.maximum(sizes - shortest + 1, 0))
    windows = stretch_hash(running_sums(BYTE_VALUES[data]), at, at + shortest)
    order = np.argsort(windows, kind="stable")
    at, windows = at[order], windows[order]
    new = np.r_[True, windows[1:] != windows[:-1]] if len(at) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, len(at)])
    before = np.where(np.isin(at, begins), -1, data[at - 1].astype(np.int16))
    if len(first):
        low, high = np.minimum.reduceat(before, first), np.maximum.reduceat(before, first)
        heads = (count > 1) & ((low != high) | (low < 0))
        first, count = first[heads], count[heads]
    piece = np.searchsorted(begins, at, side="right") - 1
    for i, n in zip(first.tolist(), count.tolist()):
        found = [(p, a - b) for p, a, b in zip(piece[i:i + n].tolist(), at[i:i + n].tolist(), begins[piece[i:i + n]].tolist())]
        suffixes = sorted((pieces[p][a:], p, a) for p, a in found)
        common = [common_prefix(x[0], y[0]) for x, y in zip(suffixes, suffixes[1:])]
        for length, begin, end in prefix_intervals(common, shortest):
            inside = suffixes[begin:end]
            left = {pieces[p][a - 1] if a else (p, a) for _, p, a in inside}
            if len(left) > 1:
                yield inside[0][0][:length], [(p, a) for _, p, a in inside]


def _passages(marked: DataFrame, shortest: int) -> DataFrame:
    """The text of the listed passages, with their anchors."""
    read = _byte_paths(shortest)

    def cut(batches):
        for batch in text_slices(batches):
            data, _ = text_bytes(batch.column("text"))
            offsets, paths = read(batch)
            start = paths.first - offsets[paths.text]
            few, many = among(batch, "_few", paths.text, start), among(batch, "_many", paths.text, start)
            again = among(batch, "_again", paths.text, start)
            left = np.flatnonzero(few | many)
            raw = data.tobytes()
            pieces = [raw[a:b + shortest] for a, b in zip(paths.first[left].tolist(), paths.last[left].tolist())]
            yield pa.RecordBatch.from_arrays(
                [signed(paths.anchor[left]), pa.array(many[left]), pa.array(again[left].astype(np.int64) + 1),
                 batch.column("doc_id").take(pa.array(paths.text[left])), pa.array(start[left], pa.int32()), pa.array(pieces, pa.binary())],
                names=["anchor", "crowded", "n", "doc_id", "start", "piece"])

    return marked.mapInArrow(cut, "anchor long, crowded boolean, n long, doc_id long, start int, piece binary")


def longest_repeats(passages: DataFrame, shortest: int, groups: int) -> DataFrame:
    """The longest repeat at every place of distinct passages where one starts: doc_id, start (byte) and length.

    That is enough to tell which bytes occur again; `repeat_groups` has all repeats. The passages' anchors are dealt into `groups` groups, each searched in one go.
    """

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("anchor")
        anchor = rows.column("anchor").to_numpy()
        doc, start, pieces = (rows.column(c).to_pylist() for c in ("doc_id", "start", "piece"))
        cuts = [0, *(np.flatnonzero(np.diff(anchor)) + 1).tolist(), len(anchor)]
        out: tuple[list, ...] = ([], [], [])
        several = [i for a, b in zip(cuts, cuts[1:]) if b - a > 1 for i in range(a, b)]
        longest: dict[tuple[int, int], int] = {}
        for text, found in maximal_repeats([pieces[i] for i in several], shortest) if several else ():
            for place in found:
                longest[place] = max(longest.get(place, 0), len(text))
        for (p, a), length in longest.items():
            for column, value in zip(out, (doc[several[p]], start[several[p]] + a, length)):
                column.append(value)
        return pa.table({"doc_id": pa.array(out[0], pa.int64()), "start": pa.array(out[1], pa.int32()), "length": pa.array(out[2], pa.int32())})

    return (passages.select("anchor", "doc_id", "start", "piece", F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("part"))
            .groupBy("part").applyInArrow(search, "doc_id long, start int, length int"))


def _lone_windows(passages: DataFrame, shortest: int) -> DataFrame:
    """Start of every window that occurs once, for anchors with many distinct passages."""
    def windows(batches):
        for batch in batches:
            column = batch.column("piece")
            data, offsets = text_bytes(column)
            count = np.diff(offsets) - shortest + 1
            at = ranges(offsets[:-1], count)
            row = pa.array(np.repeat(np.arange(len(count)), count))
            start = np.repeat(batch.column("start").to_numpy() - offsets[:-1], count) + at
            yield pa.RecordBatch.from_arrays(
                [batch.column("anchor").take(row), signed(stretch_hash(running_sums(BYTE_VALUES[data]), at, at + shortest)),
                 batch.column("n").take(row), batch.column("doc_id").take(row), pa.array(start, pa.int32())],
                names=["anchor", "window", "n", "doc_id", "start"])

    rows = passages.select("anchor", "n", "doc_id", "start", "piece").mapInArrow(
        windows, "anchor long, window long, n long, doc_id long, start int")
    return rows.groupBy("anchor", "window").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"),
                                                F.min("start").alias("start")).where("n = 1").select("doc_id", "start")


def _marked(documents: DataFrame, shortest: int) -> DataFrame:
    """The documents with the lists from which `_repeated_windows` tells the windows that occur again."""
    read = _byte_paths(shortest)
    lone = stored(lone_paths(documents.where("doc_id is not null"), read), "byte-paths")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    marked = documents.join(lone, "doc_id", "left")
    # An anchor with one distinct path has nothing to compare; its path occurs again as a whole.
    several, many, once = F.col("paths") > 1, F.col("paths") > MOST, F.col("n") == 1
    paths = first_paths(marked, read).where(several).groupBy("doc_id").agg(
        F.collect_list(F.when(~many, F.col("start"))).alias("_few"), F.collect_list(F.when(many, F.col("start"))).alias("_many"),
        F.collect_list(F.when(~once, F.col("start"))).alias("_again"))
    marked = marked.join(paths, "doc_id", "left")
    passages = _passages(marked, shortest)
    found = longest_repeats(passages.where("not crowded"), shortest, 1 + size // GROUP_BYTES)
    marks = (_lone_windows(passages.where("crowded"), shortest).select("doc_id", F.struct("start", F.lit(0).alias("length")).alias("mark"))
             .union(found.select("doc_id", F.struct("start", "length")))
             .groupBy("doc_id").agg(F.collect_list("mark").alias("_marks")))
    return marked.join(marks, "doc_id", "left")


LISTS = ("_lone", "_few", "_many", "_again", "_marks")


def _repeated_windows(batch: pa.RecordBatch, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and offsets of a batch of `_marked`, and the first and last window of each run of windows that occur again."""
    data, _ = text_bytes(batch.column("text"))
    offsets, paths = _byte_paths(shortest)(batch)
    row, mark = listed(batch.column("_marks"))
    start, length = (np.array([m[k] for m in mark], np.int64) for k in ("start", "length"))
    single = length == 0
    known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)[paths.text]
    begin = paths.first - offsets[paths.text]
    compared = among(batch, "_few", paths.text, begin) & ~among(batch, "_again", paths.text, begin)
    again = known & ~among(batch, "_lone", paths.text, begin) & ~compared
    count = (paths.last - paths.first + 1)[again]
    at, text = ranges(paths.first[again], count), np.repeat(paths.text[again], count)
    at = at[~np.isin((text << 40) | (at - offsets[text]), ((row.astype(np.int64) << 40) | start)[single])]
    more = (offsets[row] + start)[~single]
    repeated = covered(np.r_[at, more], np.r_[at + 1, more + length[~single] - shortest + 1], len(data))
    edges = np.flatnonzero(np.diff(np.r_[False, repeated, False]))
    return data, offsets, edges[::2], edges[1::2] - 1


def cut_repeated_bytes(documents: DataFrame, shortest: int = 200) -> DataFrame:
    """The documents' UTF-8 bytes without every string of `shortest` bytes that also starts elsewhere.

    All copies go, the first one too, and elsewhere may be in the same document. Adds
    n_bytes, n_removed, n_spans (runs of removed bytes) and kept (binary: the bytes left may
    end within a character) in place of columns of these names. Null texts count as empty.
    Rows without doc_id are returned whole and make no other row a repeat; rows that share a
    doc_id are documents of their own, which repeat each other.
    """
    def cut(batch: pa.RecordBatch) -> dict:
        data, offsets, first, last = _repeated_windows(batch, shortest)
        gone = covered(first, last + shortest, len(data))
        removed = np.r_[0, np.cumsum(gone)][offsets]
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        full = offsets[:-1][np.diff(offsets) > 0]
        opens[full] = gone[full]
        left = (offsets - removed).astype(np.int32)
        return {"n_bytes": np.diff(offsets), "n_removed": np.diff(removed), "n_spans": np.diff(np.r_[0, np.cumsum(opens)][offsets]),
                "kept": pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])}

    return add_columns(_marked(documents, shortest), cut, "n_bytes long, n_removed long, n_spans long, kept binary", drop=LISTS)


def _regions(marked: DataFrame, shortest: int) -> DataFrame:
    """Every run of repeated windows: region (hash of its bytes), doc_id, start and text (its bytes)."""
    def runs(batches):
        for batch in text_slices(batches):
            data, offsets, first, last = _repeated_windows(batch, shortest)
            row, raw = np.searchsorted(offsets, first, side="right") - 1, data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [signed(stretch_hash(running_sums(BYTE_VALUES[data]), first, last + shortest)), batch.column("doc_id").take(pa.array(row)),
                 pa.array(first - offsets[row], pa.int32()), pa.array([raw[a:b + shortest] for a, b in zip(first.tolist(), last.tolist())], pa.binary())],
                names=["region", "doc_id", "start", "text"])

    return marked.mapInArrow(runs, "region long, doc_id long, start int, text binary")


def _heads(regions: DataFrame, shortest: int, groups: int) -> DataFrame:
    """Places (region, start) of all windows that don't have the same byte before them everywhere."""
    def pieces(batches):
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            paths, raw = window_paths(BYTE_VALUES[data], offsets, shortest, ANCHOR), data.tobytes()
            start = paths.first - offsets[paths.text]
            begin = paths.first - (start > 0)
            yield pa.RecordBatch.from_arrays(
                [signed(paths.anchor), batch.column("region").take(pa.array(paths.text)), pa.array(start, pa.int32()),
                 pa.array([raw[a:b + shortest] for a, b in zip(begin.tolist(), paths.last.tolist())], pa.binary())],
                names=["anchor", "region", "start", "piece"])

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        start, region = rows.column("start").to_numpy(), rows.column("region").to_numpy()
        data, offsets = text_bytes(pa.concat_arrays(rows.column("piece").chunks))
        begin = offsets[:-1] + (start > 0)
        count = offsets[1:] - begin - shortest + 1
        at, row = ranges(begin, count), np.repeat(np.arange(len(start)), count)
        place = at - begin[row] + start[row]
        before = np.where(place == 0, -1, data[at - 1].astype(np.int16))
        windows = np.zeros(len(at), np.uint64)
        # A run of one word has very many pieces of one anchor: hash a part of the bytes at a time.
        cuts = [0, *(np.flatnonzero(np.diff(offsets[1:] // GROUP_BYTES)) + 1).tolist(), len(start)]
        for i, j in zip(cuts, cuts[1:]):
            part = slice(*np.searchsorted(row, [i, j]))
            inside = at[part] - offsets[i]
            windows[part] = stretch_hash(running_sums(BYTE_VALUES[data[offsets[i]:offsets[j]]]), inside, inside + shortest)
        order = np.argsort(windows, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(windows[order]) != 0])
        low, high = np.minimum.reduceat(before[order], first), np.maximum.reduceat(before[order], first)
        heads = order[np.repeat((low != high) | (low < 0), np.diff(np.r_[first, len(order)]))]
        return pa.table({"region": region[row[heads]], "start": pa.array(place[heads], pa.int32())})

    rows = regions.select("region", "text").mapInArrow(pieces, "anchor long, region long, start int, piece binary")
    return (rows.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(groups))).groupBy("part")
            .applyInArrow(search, "region long, start int"))


def repeats_of_window(common: list[int], sizes: list[int], before: list[int], copies: list[int], shortest: int, width: int) -> Iterator[tuple[int, int, int]]:
    """(length, from, to) of the maximal repeats that begin with one window and go on for less than `width` bytes.

    The places are in order of what follows: sizes[i] bytes, of which the first common[i] (`width`
    at most) are those of the next place too. before[i] is the byte before the window, or -1 where
    a region begins. A region has other bytes on both sides at each of its copies[i] places, so
    it is a repeat itself, however long, unless another place has the same `width` bytes.
    """
    changes = [0]
    for a, b in zip(before, before[1:]):
        changes.append(changes[-1] + (a != b or a < 0))
    for length, begin, end in prefix_intervals([shortest + c for c in common], shortest):
        if length < shortest + width and changes[end - 1] > changes[begin]:
            yield length, begin, end
    for i, size in enumerate(sizes):
        if copies[i] > 1 and before[i] < 0 and min(size, width) > max(common[max(i - 1, 0):i + 1], default=-1):
            yield shortest + size, i, i + 1


REPEATS = "array<struct<repeat_id long, length int, last long>>"


def _sorted_places(regions: DataFrame, shortest: int, width: int, groups: int, tasks: int) -> DataFrame:
    """Places in distinct regions, in order of their window and the `width` bytes behind it.

    `places` lists those of each region, with the rank that equal ones share so far and the
    repeats named there. Places that still have the same bytes as another share a rank again, and
    repeats that go on for `width` bytes or more are left to a wider search. For these places
    `behind` tells how many bytes of their region follow the window; it is null for all others.
    """
    def tails(batches):
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            rows, places = pc.list_parent_indices(batch.column("places")).to_numpy(), pc.list_flatten(batch.column("places"))
            starts, copies = pc.struct_field(places, "start").to_numpy(), batch.column("n").to_numpy()[rows]
            at, end, raw = offsets[rows] + starts, offsets[rows + 1], data.tobytes()
            windows, behind = stretch_hash(running_sums(BYTE_VALUES[data]), at, at + shortest), end - at - shortest
            # A region with copies may be a repeat as a whole, which is named after all its bytes.
            end = np.where((starts == 0) & (copies > 1), end, np.minimum(end, at + shortest + width))
            part = np.cumsum(end - at) // BATCH_BYTES
            for i in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
                some = places.take(pa.array(i))
                yield pa.RecordBatch.from_arrays(
                    [signed(windows[i]), pc.struct_field(some, "rank"), pc.struct_field(some, "repeats"),
                     pa.array(np.where(starts[i] == 0, -1, data[at[i] - 1].astype(np.int32)), pa.int32()),
                     pa.array(copies[i]), batch.column("region").take(pa.array(rows[i])), pa.array(starts[i], pa.int32()),
                     pa.array(behind[i], pa.int32()), pa.array([raw[a + shortest:b] for a, b in zip(at[i].tolist(), end[i].tolist())], pa.binary())],
                    names=["window", "rank", "repeats", "before", "n", "region", "start", "behind", "tail"])

    def search(rows: pa.Table) -> pa.Table:
        text = rows.column("tail").to_pylist()
        keys = list(zip(rows.column("window").to_pylist(), rows.column("rank").to_pylist(), text))
        order = sorted(range(len(text)), key=keys.__getitem__)
        rows, text = rows.drop_columns("tail").take(order).combine_chunks(), [text[i] for i in order]
        window, base = rows.column("window").to_numpy(), rows.column("rank").to_numpy()
        before, copies, sizes = rows.column("before").to_pylist(), rows.column("n").to_pylist(), [len(t) for t in text]
        new = np.r_[True, (np.diff(window) != 0) | (np.diff(base) != 0)]
        cuts = [*np.flatnonzero(new).tolist(), len(window)]
        common = [-1 if cut else min(common_prefix(a, b), width) for a, b, cut in zip(text, text[1:], new[1:].tolist())]
        found = [(a + i, int.from_bytes(blake2b(text[a + i][:length - shortest], digest_size=8, key=window[a].tobytes()).digest(), "big", signed=True),
                  length, int(base[a]) + j - 1)  # ranks count within the window
                 for a, b in zip(cuts, cuts[1:])
                 for length, i, j in repeats_of_window(common[a:b - 1], sizes[a:b], before[a:b], copies[a:b], shortest, width)]
        at = np.arange(len(window))
        begin = np.maximum.accumulate(np.where(new, at, 0))
        # What was named at places that were equal so far belongs to the first of them.
        named = rows.column("repeats").combine_chunks()
        held = pc.list_flatten(named)
        earlier = [begin[pc.list_parent_indices(named).to_numpy()], *(pc.struct_field(held, k).to_numpy() for k in ("repeat_id", "length", "last"))]
        first, name, length, last = np.c_[np.array(found, np.int64).reshape(-1, 4).T, np.array(earlier, np.int64)]
        by = np.lexsort((last, length, name, first))
        repeats = pa.StructArray.from_arrays([pa.array(name[by]), pa.array(length[by], pa.int32()), pa.array(last[by])], ["repeat_id", "length", "last"])
        ends = np.r_[0, np.cumsum(np.bincount(first, minlength=len(window)))]
        same = np.r_[False, np.array(common, np.int64) >= width, False]
        return pa.table({"window": window, "rank": base + np.maximum.accumulate(np.where(same[:-1], 0, at)) - begin, "region": rows.column("region"),
                         "start": rows.column("start"), "repeats": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), repeats),
                         "behind": pa.array(rows.column("behind").to_numpy(), pa.int32(), mask=~(same[:-1] | same[1:]))})

    rows = regions.select("region", "n", "text", "places").mapInArrow(
        tails, f"window long, rank long, repeats {REPEATS}, before int, n long, region long, start int, behind int, tail binary")
    return (rows.withColumn("part", F.pmod(F.xxhash64("window", "rank"), F.lit(groups))).repartition(tasks, "part").groupBy("part")
            .applyInArrow(search, f"window long, rank long, region long, start int, repeats {REPEATS}, behind int"))


def _ranked_places(distinct: DataFrame, heads: DataFrame, size: int, shortest: int) -> DataFrame:
    """`repeat_groups` with places in distinct regions, `size` bytes in all; `heads` are the places.

    Most places differ soon behind their window. Only those that don't are compared further.
    """
    left = heads.select("region", "start", F.lit(0).cast("long").alias("rank"), F.array().cast(REPEATS).alias("repeats"))
    width, settled = COMPARED, None
    total = heads.count() * width
    while settled is None or total:
        # Tails of one text compress so well that shuffled bytes don't tell how much a task has to cut or sort.
        groups = 1 + (size + total) // SORTED_BYTES
        tasks = max(1 + groups // GROUPS_A_TASK, min(groups, distinct.sparkSession.sparkContext.defaultParallelism))
        places = left.repartition(tasks, "region").groupBy("region").agg(F.collect_list(F.struct("start", "rank", "repeats")).alias("places"))
        searched = distinct.repartition(tasks, "region").join(places, "region")
        found = stored(_sorted_places(searched, shortest, width, groups, tasks), "sorted-places")
        done, left = found.where("behind is null").drop("behind"), found.where("behind is not null")
        settled = done if settled is None else settled.union(done)
        width *= WIDER
        total = left.agg(F.sum(F.least("behind", F.lit(width)))).first()[0]
    return settled


def repeat_groups(documents: DataFrame, shortest: int = 200) -> DataFrame:
    """Every maximal repeat of `shortest` bytes or more with all its occurrences, as sorted places.

    A repeat is maximal if its occurrences don't all have the same byte before them, nor all
    the same one behind. A row is a place (doc_id, start in bytes) where repeats begin. Places
    with the same first `shortest` bytes have the same `window` and are in order of what
    follows (`rank`), so a repeat's occurrences are neighbours: it is named once, in `repeats`
    of its first place, with its length and the `last` rank. The rows thus grow with the text,
    while occurrences of nested repeats grow with its square where one word repeats for long;
    `occurrences` lists them for the repeats of interest.

    Repeats lie in regions, the runs of windows that occur again. Equal regions are searched
    once. Only places where the byte before a window differs can begin a maximal repeat; the
    rest of the region tells how far each one goes.
    """
    regions = _regions(_marked(documents.select("doc_id", "text"), shortest), shortest)
    regions = stored(regions.withColumn("place", F.monotonically_increasing_id()), "repeated-regions")
    distinct = stored(regions.groupBy("region").agg(F.first("text").alias("text"), F.count("*").alias("n"), F.min("place").alias("place")), "distinct-regions")
    size = distinct.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    heads = stored(_heads(distinct, shortest, 1 + 8 * size // GROUP_BYTES), "repeat-starts")
    found = _ranked_places(distinct, heads, size, shortest)
    places = regions.select("region", "doc_id", F.col("start").alias("begin"), "place").join(
        distinct.select("region", F.col("place").alias("named")), "region")
    return found.join(places, "region").select(
        "window", "rank", "doc_id", (F.col("begin") + F.col("start")).alias("start"),
        F.when(F.col("place") == F.col("named"), F.col("repeats")).otherwise(F.slice("repeats", 1, 0)).alias("repeats"))


def occurrences(groups: DataFrame, longer: int = 0) -> DataFrame:
    """A row per occurrence of the repeats in `groups` of at least `longer` bytes: repeat_id, doc_id, start and length."""
    repeats = groups.select("window", F.col("rank").alias("first"), F.explode("repeats").alias("repeat")).select("window", "first", "repeat.*")
    return (repeats.where(F.col("length") >= longer).join(groups.select("window", "rank", "doc_id", "start"), "window")
            .where("rank between first and last").select("repeat_id", "doc_id", "start", "length"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many bytes lie in repeated passages, in how many runs, and the SHA-256 of the rest."""
    kept = cut_repeated_bytes(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal repeat of 200 bytes or more in the documents with all its places, see `repeat_groups`."""
    return repeat_groups(table(spark, data_dir, "documents"))
