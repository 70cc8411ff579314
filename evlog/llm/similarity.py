"""Exact similarity join of documents on sets of word n-grams.

Two sets are linked when their intersection holds at least `percent` hundredths of their union.
They then differ in few elements, and the pigeonhole principle finds every such pair:

* Every set lists its n-grams in one order that holds for all sets. Similar sets have at least
  `least_with_any` n-grams in common among the first ones, as many as `signatures` returns.
* Any order finds all pairs. N-grams that are frequent in a part of the documents come last, so
  that common lines and phrases bring few sets together.

Sets that share so many first n-grams are compared in full. Equal sets are one set throughout.
Since only components are wanted, the sets of an n-gram are first compared with one of them, and
then only those that are still in different components with each other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evlog.llm.graph import components
from evlog.llm.sequences import LOWER, SPACED, U64, find_words, mix, running_sums, signed, stretch_hash, text_bytes
from evlog.llm.store import discard, forget_shuffles, stored, table, text_slices

#: First n-grams that similar sets share at least, if they are not too small for it; of long sets one in PART of all.
SHARED, PART = 20, 10
#: So many of them are enough to tell similar sets from chance meetings; the most crowded others are left out.
TELLING = 10
#: One document in so many tells which n-grams are frequent, and so many n-grams are remembered at most.
SAMPLED, REMEMBERED = 32, 400_000
#: 64-bit words of the short sketch that goes along with signatures; it says nothing about sets of more than twice its bits.
SHORT = 16


class Frequent(NamedTuple):
    """N-gram hashes that are frequent, ascending, and how frequent each one is (from 1)."""

    hashes: np.ndarray
    degree: np.ndarray


def least_common(size: int, percent: int) -> int:
    """How many elements a set of this size has in common with a similar one at least."""
    return -(-size * percent // 100)


def extra(size: int, percent: int) -> int:
    """How many more signatures a set has than it can differ in from a similar one that is no larger."""
    return min(max(SHARED, size // PART), least_common(size, percent))


def signatures(elements: np.ndarray, percent: int, frequent: Frequent) -> np.ndarray:
    """The first elements of a sorted set of 64-bit hashes: rare ones, then frequent ones.

    Elements that two similar sets don't share can't keep all of the shared ones out of the beginning.
    """
    size = len(elements)
    if size * (100 - percent) < percent:  # even one more element is too much, so only equal sets are similar
        return elements[:0]
    if len(frequent.hashes):
        at = np.minimum(np.searchsorted(frequent.hashes, elements), len(frequent.hashes) - 1)
        degree = np.where(frequent.hashes[at] == elements, frequent.degree[at], 0)
        elements = elements[np.argsort(degree, kind="stable")]
    return elements[:size - least_common(size, percent) + extra(size, percent)]


def least_with_any(size: int, percent: int) -> int:
    """How many signatures a set of this size shares at least with any similar one."""
    return extra(least_common(size, percent), percent)


def shingle_sets(column: pa.Array, length: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its `length`-word sequences; a shorter text is one sequence."""
    data, offsets = text_bytes(column)
    words = find_words(LOWER[data], offsets, SPACED)
    sums, found = running_sums(words.hashes), []
    for a, b in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        start = np.arange(a, max(b - length + 1, min(a + 1, b)))
        found.append(np.unique(stretch_hash(sums, start, np.minimum(start + length, b))))
    return found


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets) if sets else np.zeros(0, U64)


def most_alone(size: int, percent: int) -> int:
    """How many signatures that no other set has a set may have at most if any is similar to it; -1 if none can be."""
    if size * (100 - percent) < percent:
        return -1
    return size - least_common(size, percent) + extra(size, percent) - least_with_any(size, percent)


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([mix(s).sum() for s in sets], U64).view(np.int64)


def frequent_ngrams(documents: DataFrame, length: int) -> Frequent:
    """The n-grams that several of the sampled documents have, the most frequent ones if there are too many."""
    def split(batches):
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([signed(_flat(shingle_sets(batch.column("text"), length))[1])], names=["ngram"])

    some = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    counts = some.mapInArrow(split, "ngram long").groupBy("ngram").count().where("count > 2")
    rows = counts.orderBy(F.desc("count"), "ngram").limit(REMEMBERED).toArrow()
    hashes, count = rows.column("ngram").to_numpy().view(U64), rows.column("count").to_numpy()
    order = np.argsort(hashes)
    return Frequent(hashes[order], np.log2(count[order]).astype(np.int8))


def _alone(documents: DataFrame, length: int, percent: int, frequent: Broadcast) -> DataFrame:
    """Per set (`key1`) how many of its signatures no other set has: `alone`."""
    def sign(batches):
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), length)
            row, value = _flat([signatures(s, percent, frequent.value) for s in sets])
            yield pa.RecordBatch.from_arrays([signed(value), pa.array(set_keys(sets)[row])], names=["signature", "key1"])

    rows = documents.select("text").mapInArrow(sign, "signature long, key1 long")
    alone = rows.groupBy("signature").agg(F.min("key1").alias("key1"), F.max("key1").alias("other")).where("key1 = other")
    return alone.groupBy("key1").agg(F.count("*").alias("alone"))


def sketch(elements: np.ndarray, slots: int = 0) -> bytes:
    """One bit per slot: whether an odd number of elements falls into it. There are 2 to 4 slots an element by default.

    Two sets differ in at least as many elements as their sketches differ in bits.
    """
    slots = slots or 1 << max(2 * len(elements) - 1, 63).bit_length()
    return np.packbits(np.bincount((elements & U64(slots - 1)).astype(np.int64), minlength=slots) & 1, bitorder="little").tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """How many elements the sets of two sketches differ in at least."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    folded = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return int(np.bitwise_count(x ^ folded).sum())


def _similar(pairs: DataFrame, sets: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar. Sketches sort out most others before whole texts are moved."""
    def filtered(rows: DataFrame, column: str, test) -> DataFrame:
        def run(batches):
            for batch in batches:
                keep = [test(*values) for values in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "nx", "ny")))]
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

        x, y = (sets.select(F.col("doc_id").alias(node), F.col(column).alias(name), F.col("size").alias("n" + name))
                for node, name in (("a", "x"), ("b", "y")))
        return rows.join(x, "a").join(y, "b").select("a", "b", "x", "y", "nx", "ny").mapInArrow(run, "a long, b long")

    def possible(x: bytes, y: bytes, nx: int, ny: int) -> bool:
        return (100 + percent) * least_difference(x, y) <= (100 - percent) * (nx + ny)

    def true(x: str, y: str, nx: int, ny: int) -> bool:
        union = len(np.union1d(*shingle_sets(pa.array([x, y]), length)))
        return 100 * (nx + ny - union) >= percent * union

    return filtered(filtered(pairs, "sketch", possible), "text", true)


def similar_documents(documents: DataFrame, length: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id that links lead to) of every document.

    Words are runs of bytes between ASCII white space, with A-Z lower-cased. A text with fewer
    than `length` words is one n-gram. Null texts and texts without words have no n-grams and no
    links. Rows without doc_id are returned with a null component and link with nothing. Rows that
    share a doc_id should hold the same text; of different texts under one id links may be missed.
    """
    def measure(batches):
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), length)
            known = [len(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(known, pa.int64()), pa.array(set_keys(sets)), pa.array(set_keys([s ^ U64(0x5DEECE66D) for s in sets])),
                 pa.array([most_alone(n, percent) for n in known], pa.int64())], names=["doc_id", "n_shingles", "key1", "key2", "most_alone"])

    sizes = stored(documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, n_shingles long, key1 long, key2 long, most_alone long"), "shingle-sizes")
    named = sizes.where("doc_id is not null and n_shingles > 0")
    classes = named.groupBy("key1", "key2", "n_shingles").agg(F.min("doc_id").alias("first"), F.first("most_alone").alias("most_alone"))
    same = named.join(classes, ["key1", "key2", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    known = documents.where("doc_id is not null")
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_ngrams(known, length))
    alone = _alone(known, length, percent, frequent)
    wanted = stored(classes.join(alone, "key1", "left").where("coalesce(alone, 0) <= most_alone").select(F.col("first").alias("doc_id")).distinct(),
                    "sets-to-compare")
    forget_shuffles(documents.sparkSession)  # of all signatures, the largest of this job

    def gather(batches):
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), length)
            names = [signatures(s, percent, frequent.value) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([least_with_any(len(s), percent) for s in sets], pa.int32()), pa.array([sketch(s) for s in sets], pa.binary()),
                 pa.array([np.frombuffer(sketch(s, 64 * SHORT), np.int64) if len(s) <= 128 * SHORT else None for s in sets], pa.list_(pa.int64())),
                 batch.column("text"), pa.array([n.view(np.int64) for n in names], pa.list_(pa.int64()))],
                names=["doc_id", "size", "least", "sketch", "short", "text", "signatures"])

    # Texts are kept and not their sets, which take more room.
    sets = stored(documents.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        gather, "doc_id long, size long, least int, sketch binary, short array<long>, text string, signatures array<long>"), "shingle-sets")
    discard(wanted)
    signed_ = sets.select("doc_id", "least", F.explode("signatures").alias("signature"))
    centre = signed_.groupBy("signature").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("other")).where("b != other")
    star = signed_.join(centre, "signature").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()
    links = stored(_similar(star, sets, length, percent), "similar")

    found = components(links)
    grouped = signed_.join(centre.select("signature"), "signature").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "signature", "doc_id", F.coalesce("component", "doc_id").alias("component"), "least")
    split = grouped.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
                                             F.sum(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 36))).alias("holders")).where("low != high")
    # A set without enough shared signatures left has no similar one in another component. The others do without
    # their most crowded signatures as long as they still share TELLING others with similar sets.
    crowded = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("n"), "holders", "signature"))
    apart = (grouped.join(split.select("signature", "n", "holders"), "signature").withColumn("crowded", crowded)
             .withColumn("left", F.count("*").over(Window.partitionBy("doc_id"))).where((F.col("left") >= F.col("least")) & (F.col("crowded") > F.col("least") - TELLING))
             .withColumn("least", F.least("least", F.lit(TELLING))))
    # Signatures that the same sets have are one row with their number. What two sets have left out of them comes first for both.
    apart = apart.groupBy("holders", "doc_id", "component", "least").agg(F.count("*").alias("n"))
    apart = stored(apart.join(sets.select("doc_id", "size", "short"), "doc_id"), "apart")
    left, right = (apart.select("holders", *(F.col(c).alias(c + side) for c in ("doc_id", "component", "least", "n", "size", "short"))) for side in "ab")
    # The join itself leaves out pairs whose short sketches differ too much, so that few of them are made.
    differ = sum(F.bit_count(F.col("shorta")[i].bitwiseXOR(F.col("shortb")[i])) for i in range(SHORT))
    near = left.join(right, (left["holders"] == right["holders"]) & (F.col("componenta") < F.col("componentb"))
                     & ((100 + percent) * F.coalesce(differ, F.lit(0)) <= (100 - percent) * (F.col("sizea") + F.col("sizeb")))
                     & (100 * F.least("sizea", "sizeb") >= percent * F.greatest("sizea", "sizeb")))
    shared = near.groupBy(F.col("doc_ida").alias("a"), F.col("doc_idb").alias("b")).agg(
        F.sum(F.least("na", "nb")).alias("n"), F.min(F.greatest("leasta", "leastb")).alias("least")).where("n >= least")
    rest = shared.select("a", "b").join(star, ["a", "b"], "left_anti")
    more = stored(_similar(rest, sets, length, percent), "similar")
    discard(sets)
    discard(apart)

    final = components(links.union(more).union(same))
    return sizes.join(final, sizes["doc_id"] == final["node"], "left").select(
        sizes["doc_id"], "n_shingles", F.coalesce("component", sizes["doc_id"]).alias("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word sequences agree to 85 % or more, directly or through others."""
    return similar_documents(table(spark, data_dir, "documents"))
