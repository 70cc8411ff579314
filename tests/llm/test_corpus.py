"""Packing, shards, benchmark matches and the trained classifiers."""

import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_similar
from evlog.llm import contamination
from evlog.llm.contamination import mark_contamination
from evlog.llm.language import document_languages, identify, train
from evlog.llm.licences import find_licences
from evlog.llm.licences import train as train_licences
from evlog.llm.packing import pack, plan
from evlog.llm.sharding import sharded_documents
from evlog.llm.toxicity import document_toxicity


def best_fit(lengths, capacity):
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else capacity) - length)
    return len(room)


def test_plan_equals_best_fit_decreasing():
    draw = random.Random(2)
    for _ in range(50):
        capacity = draw.choice([7, 16, 100])
        lengths = [draw.randint(1, capacity) for _ in range(draw.randint(0, 200))]
        used = {p.sequence + i // p.each for p in plan(Counter(lengths), capacity) for i in range(p.count)}
        assert len(used) == best_fit(lengths, capacity)


def test_packed_pieces_hold_every_token_once(documents, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(documents, capacity=64).collect()
    size = Counter()
    for r in rows:
        size[r.doc_id] += r.length
    assert size == {doc: len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for doc, text in texts}
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found in places.values():
        found.sort()
        assert [o for o, _ in found] == [sum(n for _, n in found[:i]) for i in range(len(found))] and sum(n for _, n in found) <= 64


def test_piece_ids_are_those_of_the_tokenizer(spark):
    """Cut into pieces, with text that is a single token as it stands."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a<|endoftext|>b", "<|endoftext|>", "many words " * 30, "", None]
    rows = pack(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int"), capacity=16).collect()
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc)
        assert [p[0] for p in pieces] == list(range(len(pieces))) and sum(p[2] for p in pieces) == len(ids)
        assert all(crc == crc32(ids[start:start + length].tobytes()) for _, start, length, crc in pieces)
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, sf001):
    rows = sharded_documents(spark, sf001).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    assert (rows.groupby(["text_crc32", "size"])["shard"].nunique() == 1).all()


def test_benchmark_phrases(spark, monkeypatch):
    item = "the quick brown fox jumps over the lazy dog and runs far away"
    items = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, "..."), (1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x " + item.upper() + " y"), (2, "quick brown fox"), (3, "a short, item! b"), (4, None), (5, "")], "doc_id long, text string")
    for part in (contamination.PART_BYTES, 30):
        monkeypatch.setattr(contamination, "PART_BYTES", part)
        got = {r.doc_id: ([(h["from"], h["to"]) for h in r.hits], r["items"]) for r in mark_contamination(docs, items).collect()}
        assert got == {1: ([(1, 14)], [1]), 2: ([], []), 3: ([(1, 3)], [2]), 4: ([], []), 5: ([], [])}


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (4, "é")], "doc_id long, text string")
    model = train(spark.read.parquet(f"{sf001}/documents.parquet"), rows=300)
    assert [r.lang_pred == "und" for r in identify(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]


def test_languages_without_labelled_or_any_rows(spark):
    docs = spark.createDataFrame([(1, "words", None, "x"), (2, None, None, "x"), (3, "12", None, "x")], "doc_id long, text string, lang string, score string")
    for rows in (docs, docs.where("false")):
        got = {r.doc_id: (r.lang_pred, r.score, r.accepted) for r in identify(rows, train(rows)).collect()}
        assert got == {r.doc_id: ("und", 0.0, r.text == "words") for r in rows.collect()}


def test_every_language_is_learned(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert set(train(docs, rows=40).languages) == {r.lang for r in docs.where("lang is not null").select("lang").distinct().collect()}


def test_similar_rows_without_or_with_equal_ids(spark):
    """Rows without an id stay, and rows that share one become one."""
    text = " ".join(map(str, range(40)))
    rows = [(None, text), (None, text), (1, text), (1, text), (2, text), (3, None), (3, "other words"), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", 9) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = drop_similar(spark, docs, "").collect()
    assert sorted(((r.doc_id or 0, r.text or "") for r in got)) == [(0, text), (0, text), (1, text), (3, "other words"), (4, "")]


def test_toxicity_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic is not null")
    rows = document_toxicity(spark, sf001).where("held_out").join(truth, "doc_id").toPandas()
    bad, good = rows[rows.toxic == 1].score.to_numpy(), rows[rows.toxic == 0].score.to_numpy()
    assert np.mean(bad[:, None] > good) > 0.75 and (good < 0.5).all()


def test_licence_notices(spark, sf001):
    model = train_licences(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text"), rows=300)
    docs = spark.createDataFrame([(1, "Some words.\nReleased under the MIT License.\nMore."), (2, "We took the license plate of the car."), (3, None),
                                  (4, "Licensed under the Apache License, Version 2.0 (the \"License\")"), (5, "Licensed under the ISC License\nx"),
                                  (6, "This program is made available under the terms of the Eclipse Public License 2.0"), (7, "")], "doc_id long, text string")
    assert {(r.doc_id, r.place, r.family) for r in find_licences(docs, model).collect()} == {
        (1, 1, "MIT"), (4, 0, "Apache"), (5, 0, "unknown"), (6, 0, "unknown")}
