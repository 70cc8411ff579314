"""Search for benchmark texts in a corpus with a positional inverted index.

The index is split by document, as in a search service: each task keeps, for the texts that it
has just read, the positions of every word that some benchmark item uses. A test phrase is
looked up from its rarest word: that word's positions, moved back by its place in the phrase,
are the only candidates, and the lists of the other words, rarer ones first, thin them out.
Most phrases end at their first word, and neither texts nor postings are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.llm.sequences import ALPHANUMERIC, LOWER, covered, find_words, ranges, text_bytes
from evlog.llm.store import add_columns, table

#: Benchmark text that one search holds in memory, in bytes; longer tables are searched in several parts.
PART_BYTES = 32 << 20


class Phrases(NamedTuple):
    terms: np.ndarray    # hashes of all words in use, sorted
    words: np.ndarray    # phrase x place: index into terms, -1 beyond the end of a short phrase
    items: np.ndarray    # the item of each phrase


def _words(column: pa.Array):
    data, offsets = text_bytes(column)
    return find_words(LOWER[data], offsets, ALPHANUMERIC)


def phrases_of(items: list[tuple[int, str]], window: int) -> Phrases:
    """All distinct phrases of `window` words per item; an item with fewer words is one phrase."""
    words = _words(pa.array([text for _, text in items], pa.string()))
    sizes = np.diff(words.offsets)
    count = np.where(sizes >= window, sizes - window + 1, np.minimum(sizes, 1))
    terms, index = np.unique(words.hashes, return_inverse=True)
    at = ranges(words.offsets[:-1], count)[:, None] + np.arange(window)
    item = np.repeat(np.arange(len(items)), count)
    inside = at < words.offsets[item + 1][:, None]
    table_ = np.where(inside, np.r_[index, -1][np.minimum(at, len(index))], -1)
    unique = np.unique(np.c_[item, table_], axis=0) if len(table_) else np.zeros((0, window + 1), np.int64)
    return Phrases(terms, unique[:, 1:], np.array([i for i, _ in items], np.int64)[unique[:, 0]])


def find_phrases(hashes: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, position of its first word) of every occurrence within one text."""
    n = len(hashes)
    if not n or not len(phrases.words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    term = np.searchsorted(phrases.terms, hashes)
    term[term == len(phrases.terms)] = 0
    term[phrases.terms[term] != hashes] = -1
    known = np.flatnonzero(term >= 0)
    postings = known[np.argsort(term[known], kind="stable")]
    sizes = np.bincount(term[known], minlength=len(phrases.terms))
    begins = np.cumsum(sizes) - sizes
    frequency = np.where(phrases.words >= 0, sizes[phrases.words], n + 1)
    phrase = np.flatnonzero(frequency.min(axis=1) > 0)
    order = np.argsort(frequency[phrase], axis=1, kind="stable")
    rarest = phrases.words[phrase, order[:, 0]]
    count = sizes[rarest]
    at = postings[ranges(begins[rarest], count)] - np.repeat(order[:, 0], count)
    row = np.repeat(np.arange(len(phrase)), count)
    length = (phrases.words[phrase] >= 0).sum(axis=1)[row]
    inside = (at >= 0) & (at + length <= n)
    at, row, length = at[inside], row[inside], length[inside]
    for k in range(1, phrases.words.shape[1]):
        place = order[row, k]
        want = phrases.words[phrase[row], place]
        same = (want < 0) | (term[np.minimum(at + place, n - 1)] == want)
        at, row, length = at[same], row[same], length[same]
    text = np.searchsorted(offsets, at, side="right")
    one_text = text == np.searchsorted(offsets, at + length - 1, side="right")
    return phrase[row[one_text]], at[one_text]


def _parts(benchmark: DataFrame) -> list[list[tuple[int, str]]]:
    """The items in parts of about PART_BYTES."""
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    count = 1 + int(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    for part in range(count):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == part).collect()]


def mark_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Adds n_words, hits (word ranges [from, to) that a benchmark phrase covers) and items to the documents.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased. A
    phrase is `window` words in a row of an item, or the whole of a shorter item; items
    without words match nothing. Null and empty texts have no words. Columns of the same
    names are replaced; repeated items count once per item_id.
    """
    marked = documents
    for number, items in enumerate(_parts(benchmark)):
        phrases = phrases_of(items, window)

        def search(batch: pa.RecordBatch, phrases: Phrases = phrases, number: int = number) -> dict:
            words = _words(batch.column("text"))
            phrase, at = find_phrases(words.hashes, words.offsets, phrases)
            length = (phrases.words[phrase] >= 0).sum(axis=1)
            hit = covered(at, at + length, len(words.start))
            text = np.searchsorted(words.offsets, at, side="right") - 1
            found: list[set] = [set() for _ in range(len(batch))]
            for t, item in set(zip(text.tolist(), phrases.items[phrase].tolist())):
                found[t].add(item)
            spans = []
            for a, b in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
                edges = np.flatnonzero(np.diff(np.r_[False, hit[a:b], False])) if hit[a:b].any() else np.zeros(0, int)
                spans.append([{"from": x, "to": y} for x, y in edges.reshape(-1, 2).tolist()])
            if number:
                for i, (old, items_) in enumerate(zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist())):
                    spans[i] = joined([*old, *spans[i]])
                    found[i].update(items_)
            return {"n_words": np.diff(words.offsets), "hits": spans, "items": [sorted(x) for x in found]}

        marked = add_columns(marked, search, "n_words long, hits array<struct<`from`: int, `to`: int>>, items array<long>")
    return marked


def joined(spans: list[dict]) -> list[dict]:
    """Overlapping or touching ranges as one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["from"]):
        if out and span["from"] <= out[-1]["to"]:
            out[-1] = {"from": out[-1]["from"], "to": max(out[-1]["to"], span["to"])}
        else:
            out.append(span)
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words within benchmark phrases, and which items they come from."""
    marked = mark_contamination(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return marked.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(names, 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "hits")
