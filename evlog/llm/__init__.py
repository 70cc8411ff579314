"""Corpus preparation for language-model training: de-duplication, filtering, packing.

Each module holds one operator on DataFrames (documents, vectors, benchmark items) and a
job ``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
