"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and digits or signs
that stand for letters become one letter. An Aho-Corasick automaton then finds all lexicon
entries in one pass over the text. An entry is a word or the beginning of one, so inflected
forms count. Hits within exception phrases don't count. The hits' weights, set against the
length of the text, give the score.

The lexicon, its weights and the exceptions are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.llm.language import held_out
from evlog.llm.store import add_columns, stored, table

#: Labelled documents that a lexicon is learned from, and the most entries it holds.
SAMPLE_ROWS, MOST_ENTRIES = 12_000, 5_000

# Characters that look alike, each group written as its first letter.
LOOK_ALIKES = ["aа4@αａ", "bЬвβ", "cсϲ", "eе3εєｅ", "iі1!|lӏιїｉｌ", "oо0οσｏ", "sѕ5$ｓ", "tт7τ", "xх", "pрρ", "yу", "kкκ", "mм", "nп", "hһ", "uυ", "vν", "jј", "wԝ", "dԁ", "gɡ9", "zᴢ2"]
_FOLD = str.maketrans({c: group[0] for group in LOOK_ALIKES for c in group[1:]})
_WORD = re.compile(r"[^\W_]+")
PREFIXES = range(4, 10)


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


class Lexicon(NamedTuple):
    weights: dict[str, float]      # entry: a whole word ends in a space, others may go on
    exceptions: frozenset[str]     # two words in which an entry means no harm
    slope: tuple[float, float, float]


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        found.add_word(entry.rstrip(" "), (len(entry.rstrip(" ")), entry.endswith(" "), weight))
    found.make_automaton()
    return found


def weigh(text: str, search: ahocorasick.Automaton, exceptions: frozenset[str]) -> float:
    """Sum of the weights of all entries that begin a word of the text, but for exceptions."""
    if not len(search):
        return 0.0
    folded, total = fold(text), 0.0
    for last, (size, whole, weight) in search.iter(folded):
        begin = last - size + 1
        if begin and folded[begin - 1].isalnum() or whole and folded[last + 1:last + 2].isalnum():
            continue
        if exceptions:
            around = _WORD.findall(folded[max(0, begin - 40):last + 60])
            at = len(_WORD.findall(folded[max(0, begin - 40):begin]))
            if any(" ".join(pair) in exceptions for pair in (around[max(0, at - 1):at + 1], around[at:at + 2])):
                continue
        total += weight
    return total


def _terms(text: str) -> set[str]:
    words = set(_WORD.findall(fold(text)))
    return {w + " " for w in words if len(w) > 2} | {w[:n] for w in words for n in PREFIXES if len(w) >= n}


def choose(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Entries that toxic documents hold far more often than chance explains, with their log odds.

    counts: term, toxic and clean documents with it. A beginning makes longer entries that it
    covers superfluous.
    """
    share = toxic / (toxic + clean)
    kept = {}
    for term, bad, good in counts:
        n, p = bad + good, bad / (bad + good)
        # The Chernoff bound on so many toxic documents among n, times the number of terms tried.
        if p > 0.5 and n * (p * np.log(p / share) + ((1 - p) * np.log((1 - p) / (1 - share)) if p < 1 else 0)) > np.log(100 * len(counts) + 1):
            kept[term] = float(np.log((bad + 0.5) / (toxic + 1)) - np.log((good + 0.5) / (clean + 1)))
    best = sorted(kept, key=lambda t: (-kept[t], len(t)))[:MOST_ENTRIES]
    return {t: kept[t] for t in best if not any(t[:n] in kept and t[:n] != t and kept[t[:n]] >= 0.8 * kept[t] for n in PREFIXES)}


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Weights of log hits, log length and a constant, by Newton's method with a small ridge."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), x.T @ (p - y) + 0.05 * w)
    return tuple(w.tolist())


def _measure(text: str, search: ahocorasick.Automaton, exceptions: frozenset[str]) -> tuple[float, float]:
    return float(np.log1p(weigh(text, search, exceptions))), float(np.log1p(len(text)))


def learn(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Lexicon:
    """A lexicon from at most `rows` labelled documents (doc_id, toxic), picked by a hash of doc_id.

    Without a toxic and a clean document among them the lexicon is empty.
    """
    picked = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = stored(documents.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
                    .dropDuplicates(["text"]), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, frozenset(), (0.0, 0.0, -5.0))

    def count(batches, of=_terms):
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[label].update(of(text))
            terms = [*seen[1].keys() | seen[0].keys()]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([seen[k][t] for t in terms], pa.int64()) for k in (1, 0))],
                                             names=["term", "bad", "good"])

    schema = "term string, bad long, good long"
    totals = sample.mapInArrow(count, schema).groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    tried = totals.where("bad > good and bad > 2").orderBy(F.desc(F.col("bad") - F.col("good")), "term").limit(20 * MOST_ENTRIES)
    weights = choose([tuple(r) for r in tried.collect()], toxic, clean)
    draft = Lexicon(weights, frozenset(), (0.0, 0.0, 0.0))

    def pairs(text: str) -> set[str]:
        words = _WORD.findall(fold(text))
        hit = [i for i, w in enumerate(words) if w + " " in weights or any(w[:n] in weights for n in PREFIXES)]
        return {" ".join(words[a:a + 2]) for i in hit for a in (i - 1, i) if a >= 0 and a + 2 <= len(words)}

    benign = (sample.mapInArrow(lambda batches: count(batches, pairs), schema).groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .where("good > 2 and good > 4 * bad").orderBy(F.desc("good"), "term").limit(MOST_ENTRIES))
    exceptions = frozenset(r["term"] for r in benign.collect())

    def measure(batches):
        search = automaton(draft)
        for batch in batches:
            found = [_measure(text, search, exceptions) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.float64()) for k in (0, 1)] + [batch.column("toxic").cast(pa.int64())],
                                             names=["hits", "size", "toxic"])

    points = sample.mapInArrow(measure, "hits double, size double, toxic long").toArrow()
    x = np.c_[points["hits"].to_numpy(), points["size"].to_numpy()]
    return Lexicon(weights, exceptions, _logistic(x, points["toxic"].to_numpy()))


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Adds score, from 0 to 1, to the documents in place of a column of that name; null and empty texts hold no hit."""
    hits, size, constant = lexicon.slope

    def score(batch: pa.RecordBatch) -> dict:
        search = automaton(lexicon)
        found = np.array([_measure(text, search, lexicon.exceptions) for text in batch.column("text").to_pylist()]).reshape(-1, 2)
        return {"score": 1 / (1 + np.exp(-np.clip(found @ [hits, size] + constant, -50, 50)))}

    return add_columns(documents, score, "score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    documents, labels = table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels")
    held = held_out(F.col("doc_id"), 5, 0)
    return score_toxicity(documents, learn(documents, labels.where(~held))).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
