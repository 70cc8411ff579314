"""Language identification from averaged subword embeddings.

A text's subwords are its 2 to 4 byte stretches within words, word edges included. Each falls
into one of BUCKETS rows of an embedding table; a linear softmax reads the language off their
average. Both are trained by stochastic gradient descent in numpy, on a bounded sample of
labelled rows that Spark has turned into subword counts. A part of that sample, unseen in
training, sets the softmax's temperature and the confidence below which a text is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.llm.sequences import ALPHANUMERIC, LOWER, grouped, text_bytes
from evlog.llm.store import add_columns, table, text_slices

BUCKETS, WIDTH = 1 << 13, 16
#: Labelled rows that a model is fitted on, all languages together.
SAMPLE_ROWS = 6000
#: Letters only: digits carry no language.
_LETTERS = ALPHANUMERIC.copy()
_LETTERS[0x30:0x3A] = False


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray   # bucket x language: embedding times softmax weights, over the temperature
    bias: np.ndarray
    least: float          # confidence below which a text is rejected


def subword_counts(column: pa.Array) -> np.ndarray:
    """text x bucket: how often each bucket's subwords occur."""
    data, offsets = text_bytes(column)
    data = np.where(_LETTERS[LOWER[data]], LOWER[data], 0).astype(np.uint32)
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    gaps = np.r_[0, np.cumsum(data == 0)]
    total = np.zeros(len(column) * BUCKETS, np.int64)
    for size in (2, 3, 4):
        n = max(len(data) - size + 1, 0)
        at = np.arange(n)
        # Only the first and the last byte may be a gap between words.
        at = at[(gaps[at + size - 1] == gaps[at + 1]) & (gaps[at + size] - gaps[at] < 2) & (text[at] == text[at + size - 1])]
        value = sum(data[at + j] << np.uint32(8 * j) for j in range(size))
        bucket = (value * np.uint32(0x9E3779B1 + 2 * size)) >> np.uint32(32 - 13)
        total += np.bincount(text[at] * BUCKETS + bucket, minlength=len(total))
    return total.reshape(len(column), BUCKETS)


def _in_blocks(column: pa.Array, rows: int = 256):
    for i in range(0, len(column), rows):
        yield subword_counts(column.slice(i, rows))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 12, rate: float = 2.0) -> LanguageModel:
    """Stochastic gradient descent over sparse subword counts (bucket numbers and counts of each text)."""
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    draw = np.random.default_rng(7)
    order = draw.permutation(len(y))
    held, train = order[:len(y) // 5], order[len(y) // 5:]
    only = ~np.isin(y[held], y[train])  # the few rows of a rare language are for training
    held, train = held[~only], np.r_[train, held[only]]
    shares = [c / max(c.sum(), 1) for _, c in features]
    embed, out, bias = draw.normal(0, 1, (BUCKETS, WIDTH)), np.zeros((WIDTH, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(train).tolist():
            bucket, share = features[i][0], shares[i]
            mean = share @ embed[bucket]
            error = _softmax((mean @ out + bias)[None])[0]
            error[y[i]] -= 1
            embed[bucket] -= step * np.outer(share, out @ error)
            out -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
    weights = embed @ out
    checked = held if len(held) else train
    scores = np.array([shares[i] @ weights[features[i][0]] + bias for i in checked])
    loss = {t: -np.log(_softmax(scores / t)[np.arange(len(checked)), y[checked]] + 1e-12).mean() for t in 2.0 ** np.arange(-3, 6)}
    heat = min(loss, key=loss.get)
    sure = _softmax(scores / heat)
    right = sure.argmax(axis=1) == y[checked]
    least = min(0.5, 0.9 * sure.max(axis=1)[right].min(initial=1.0))
    return LanguageModel(languages, (weights / heat).astype(np.float32), bias / heat, float(least))


def train(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on about `rows` labelled documents (text, lang, doc_id), spread over the languages.

    Each language gives an equal number of rows, or all it has; with many languages there are
    more rows, so that each can give 20. Rows are picked by a hash of
    doc_id; their whole texts are counted on the executors. Without labelled rows the model knows no language.
    """
    labelled = labelled.where("lang is not null and text is not null")
    known = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not known:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 0.0)
    rows = max(rows, 20 * len(known))
    share = F.create_map(*(F.lit(x) for k, n in known.items() for x in (k, min(1.0, rows / len(known) / n))))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.coalesce(share[F.col("lang")], F.lit(0.0)) * (1 << 20))

    def count(batches):
        for batch in text_slices(batches):
            for i, counts in enumerate(_in_blocks(batch.column("text"))):
                row, bucket = np.nonzero(counts)
                size = np.bincount(row, minlength=len(counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(i * 256, 256), grouped(bucket.astype(np.int32), size, pa.int32()),
                     grouped(counts[row, bucket].astype(np.int32), size, pa.int32())], names=["lang", "bucket", "n"])

    found = picked.select("text", "lang").mapInArrow(count, "lang string, bucket array<int>, n array<int>").toArrow()
    features = [(b.values.to_numpy(), n.values.to_numpy()) for b, n in zip(found["bucket"], found["n"])]
    return fit(features, found["lang"].to_pylist())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds lang_pred, score (its probability) and accepted to the documents.

    Texts that are null or hold no letter are `und` with score 0 and are not accepted, nor are
    texts about which the model is less sure than about any that it got right when it was
    calibrated. A model that knows no language calls every text `und` and accepts those with letters.
    Columns of the same names are replaced.
    """
    weights, bias, names = model.weights, model.bias, np.array(model.languages, object)

    def score(batch: pa.RecordBatch) -> dict:
        if not len(names):
            return {"lang_pred": ["und"] * len(batch), "score": [0.0] * len(batch), "accepted": batch.column("_letters")}
        sure = []
        for counts in _in_blocks(batch.column("text")):
            mean = counts.astype(np.float32) @ weights / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            sure.append(_softmax(mean + bias))
        chance = np.concatenate(sure) if sure else np.zeros((0, len(names)))
        letters = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
        best = np.where(letters, chance.max(axis=1), 0.0)
        return {"lang_pred": np.where(letters, names[chance.argmax(axis=1)], "und"), "score": best,
                "accepted": letters & (best >= model.least)}

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return add_columns(documents.withColumn("_letters", letters), score, "lang_pred string, score double, accepted boolean",
                       drop=("_letters",))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Documents kept out of training: the CRC-32 of the id's text leaves `part` when divided by `parts`."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = table(spark, data_dir, "documents")
    held = held_out(F.col("doc_id"), 3, 1)
    model = train(documents.where(~held))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score", "accepted")
