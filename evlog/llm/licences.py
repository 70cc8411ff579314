"""Licence notices in documents, found by a trained paragraph classifier.

A paragraph's words and word pairs go into a sparse multinomial logistic regression with one
class per licence family and one for other text. It is trained on passages of the notices below
and on paragraphs of the corpus itself. Corpus paragraphs that the training has not seen set the
probability that a notice needs. A family counts only if the paragraph also shares most of its
word pairs with a notice of that family; a paragraph that reads like a notice and is confirmed by
no family is one of an unknown licence.

All work on the corpus is done by Spark's own SQL functions and ML library.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlog.llm.store import stored, table

OTHER, UNKNOWN = "other", "unknown"
#: Usual notices of each licence family, and of licences without a name among them.
NOTICES = {
    UNKNOWN: ["Licensed under the License", "Released under the License", "Distributed under the Software License, Version 1.0",
              "This work is licensed under the Public License", "This program is made available under the terms of the License"],
    "Apache": ["Licensed under the Apache License, Version 2.0",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
               "SPDX-License-Identifier: Apache-2.0", "Distributed under the terms of the Apache Software License 2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Licensed under the BSD 3-Clause License", "Released under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-3-Clause",
            "Use of this source code is governed by a BSD-style license"],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0",
              "Available under the Creative Commons Attribution License", "Licensed under CC BY 3.0"],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0",
                 "Licensed under CC BY-NC-SA 4.0", "Licensed under CC BY-NC-ND 4.0"],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Licensed under CC BY-SA 4.0",
                 "Text is available under the Creative Commons Attribution-ShareAlike License"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
            "Released under CC0 1.0 Universal", "This work is dedicated to the public domain"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU GPL version 2 or later",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "SPDX-License-Identifier: GPL-3.0-or-later", "Released under the GPL v3"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 3", "Released under the LGPL v2.1", "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3", "Released under the AGPL v3", "SPDX-License-Identifier: AGPL-3.0-only"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT license", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "Proprietary": ["All rights reserved. No part of this publication may be reproduced without prior written permission",
                    "All rights reserved",
                    "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential"],
}
#: Corpus paragraphs that the classifier is trained and calibrated on.
SAMPLE_ROWS = 4000
#: Share of word pairs that a paragraph or a notice must have in common with the other.
CONFIRMED = 0.6
#: Share that a notice of an unknown licence has in common with some known one.
ALIKE = 0.3
#: Share of the corpus paragraphs held back from training that may look like a notice.
MISTAKEN = 0.001


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                      lambda a, b: F.concat_ws(" ", a, b))


def _with_terms(rows: DataFrame, telling: list[str] | None = None) -> DataFrame:
    """Adds the terms of each paragraph, of those alone that hold a word in `telling` if it is given."""
    words = rows.withColumn("_words", _words(F.col("paragraph")))
    if telling is not None:
        words = words.where(F.arrays_overlap("_words", F.array(*map(F.lit, telling)).cast("array<string>")))
    return words.withColumn("_pairs", _pairs(F.col("_words"))).withColumn("_terms", F.concat("_words", "_pairs"))


def paragraphs(documents: DataFrame) -> DataFrame:
    """doc_id, place (from 0) and text of every line that holds a letter."""
    lines = documents.where("text is not null").select("doc_id", F.posexplode(F.split("text", r"\R")).alias("place", "paragraph"))
    return lines.where(F.col("paragraph").rlike(r"\p{L}"))


def _passages() -> list[tuple[str, str]]:
    """Each notice, whole and without its first or last words."""
    rows = []
    for family, notices in NOTICES.items():
        for notice in notices:
            words = notice.split()
            rows += [(family, " ".join(words[a:len(words) - b])) for a in range(3) for b in range(3) if len(words) - a - b >= min(4, len(words))]
    return rows


class LicenceModel:
    """The fitted vocabulary and regression, its classes, and the probability that a family needs.

    `telling` are the words of notices that other text hardly uses. A paragraph without any of
    them shares no notice's wording, so it is other text without being scored.
    """

    def __init__(self, terms: CountVectorizerModel, regression: LogisticRegressionModel, families: list[str], telling: list[str]):
        self.terms, self.regression, self.families, self.telling, self.least = terms, regression, families, telling, 0.5

    def predict(self, rows: DataFrame) -> DataFrame:
        """Adds family (the likeliest but for OTHER), its probability and that of any family to rows with _terms."""
        chances = vector_to_array(F.col("_chances"))
        scored = self.regression.transform(self.terms.transform(rows)).withColumn("_chance", F.slice(chances, 2, len(self.families) - 1))
        best = F.array_max("_chance")
        names = F.array(*(F.lit(f) for f in self.families[1:]))
        return (scored.withColumn("probability", best).withColumn("any_family", 1 - chances[0]).withColumn("family", F.element_at(names, F.array_position("_chance", best).cast("int")))
                .drop("_features", "_chances", "_raw", "_class", "_chance"))


def train(documents: DataFrame, rows: int = SAMPLE_ROWS) -> LicenceModel:
    """Fit on the notices and on about `rows` paragraphs of the corpus, picked by a hash of id and place.

    Corpus paragraphs that contain the name of a licence are left out, as they have no label.
    """
    spark, families = documents.sparkSession, [OTHER, *sorted(NOTICES)]
    number = {f: float(i) for i, f in enumerate(families)}
    total = documents.count()
    share = min(1.0, 2 * rows / max(total, 1))
    few = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    plain = (paragraphs(few).where(~F.lower("paragraph").rlike("licen[cs]e|copyright|rights reserved|public domain|spdx"))
             .withColumn("_draw", F.xxhash64("doc_id", "place")).orderBy("_draw").limit(rows).select(F.lit(0.0).alias("label"), "paragraph", "_draw"))
    plain = stored(_with_terms(plain), "licence-sample")
    notices = _with_terms(spark.createDataFrame([(number[f], p) for f, p in _passages()], "label double, paragraph string"))
    seen = plain.where("_draw % 2 = 0").select("label", "_terms").union(notices.select("label", "_terms"))
    terms = CountVectorizer(inputCol="_terms", outputCol="_features", binary=True).fit(notices)
    model = LogisticRegression(featuresCol="_features", family="multinomial", regParam=1e-3, maxIter=60, probabilityCol="_chances",
                               rawPredictionCol="_raw", predictionCol="_class").fit(terms.transform(seen))
    common = plain.select(F.explode(F.array_distinct("_words")).alias("word")).groupBy("word").count().where(F.col("count") > plain.count() / 200)
    words = notices.select(F.explode("_words").alias("word")).distinct().join(common, "word", "left_anti")
    fitted = LicenceModel(terms, model, families, sorted(r["word"] for r in words.collect()))
    held = fitted.predict(_with_terms(plain.where("_draw % 2 != 0").select("paragraph"), fitted.telling))
    limit = held.agg(F.percentile_approx("any_family", 1 - MISTAKEN)).first()[0]
    fitted.least = max(0.5, limit or 0.0)
    return fitted


def find_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """doc_id, place, family, probability, likeness and paragraph of every licence notice.

    A document may hold several. Null and empty texts hold none. A notice that no family confirms has the
    family `unknown`; its probability is that of being a notice at all.
    """
    likely = model.predict(_with_terms(paragraphs(documents), model.telling)).where(F.col("any_family") >= model.least)
    own = F.array_distinct("_pairs")
    notices = F.create_map(*(x for f, texts in sorted(NOTICES.items())
                             for x in (F.lit(f), F.array(*(F.array_distinct(_pairs(_words(F.lit(t)))) for t in texts)))))
    likeness = lambda texts: F.array_max(F.transform(texts, lambda n: F.size(F.array_intersect(own, n)) / F.greatest(F.least(F.size(n), F.size(own)), F.lit(1))))
    named = (F.col("probability") >= model.least) & (F.col("_own") >= CONFIRMED)
    found = likely.withColumn("_own", likeness(notices[F.col("family")])).withColumn(
        "likeness", F.when(named, F.col("_own")).otherwise(likeness(F.flatten(F.map_values(notices)))))
    return found.where(named | (F.col("likeness") >= ALIKE)).select(
        "doc_id", "place", F.when(named, F.col("family")).otherwise(UNKNOWN).alias("family"),
        F.when(named, F.col("probability")).otherwise(F.col("any_family")).alias("probability"), "likeness", "paragraph")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licence families that its notices name, and how sure the least certain one is."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_licences(documents, train(documents)).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("family")).alias("families"), F.count("*").alias("n_notices"), F.min("probability").alias("probability"))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "probability")
