"""From raw documents to packed training sequences.

Every stage gets the rows that the one before has kept, works on all of them and hands on what it
decides to keep. `run` writes each stage's result to the shared checkpoint folder, so a stage that
fails is repeated alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.llm import contamination, language, packing, similarity, store, substrings

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without letters and those whose language the classifier can't tell."""
    model = language.train(docs)
    return language.identify(docs, model).where("accepted").select(COLUMNS)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group whose 5-word sequences agree to 80 % or more.

    Of rows that share a doc_id one stays, and one with a text if there is any. Rows without doc_id all stay.
    """
    groups = similarity.similar_documents(docs, length=5, percent=80)
    first = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    one = first.groupBy("doc_id").agg(F.max(F.struct(COLUMNS[1:])).alias("row")).select("doc_id", "row.*")
    return one.unionByName(docs.where("doc_id is null").select(COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 20 words and more that an earlier document has; documents without any other words go."""
    cut = substrings.cut_repeats(docs)
    return cut.where("n_words > n_removed").withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item, or all of one with 5 to 9 words."""
    marked = contamination.mark_contamination(docs, store.table(spark, data_dir, "benchmark"))
    return marked.where(~F.exists("hits", lambda hit: hit["to"] - hit["from"] >= 5)).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Gives each document its place in training sequences of 1024 tokens."""
    return packing.pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identify_languages),
    ("similar documents", drop_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = store.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store.stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
