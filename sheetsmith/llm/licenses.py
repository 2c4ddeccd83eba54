"""Licence notices in documents, found by a trained passage classifier.

Paragraphs are read in short overlapping passages, so a notice counts the same however much
prose stands around it. A multinomial logistic regression over hashed word n-grams gives every
passage a licence family, ``unknown`` for licence wording of no known family, or none. It is
trained on the notices below, whole, in part and amid prose, against passages of the corpus
itself. A prediction counts as its family only if it is as confident as held-out notices are and
if the passage also holds most words of one of the family's notices; else it is reported as
``unknown``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Usual notices of each licence family; those of "unknown" name no family.
NOTICES = {
    "agpl": ["This program is licensed under the GNU Affero General Public License, version 3.",
             "Released under the terms of the GNU Affero General Public License v3.0 or later."],
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "This project is released under the Apache License 2.0, see the LICENSE file.",
               "You may not use this file except in compliance with the Apache License."],
    "bsd": ["Released under the BSD 3-Clause License.", "Licensed under the simplified BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc0": ["Dedicated to the public domain under CC0 1.0.", "To the extent possible under law, all copyright is waived under CC0."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it under the terms of the GNU General Public License."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.",
             "This library is distributed under the terms of the GNU Lesser General Public License."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."],
    "unknown": ["All rights reserved. Use is subject to the license terms.", "Licensed under the terms of our own license agreement.",
                "This work is released under a custom license, version 1.", "Distributed under a proprietary license."],
}
NONE = "none"
# Words that say nothing about a licence; similarity leaves them out.
COMMON = ["a", "all", "and", "any", "are", "as", "by", "can", "except", "file", "for", "free", "in", "is", "it", "may", "not", "of", "or",
          "own", "our", "person", "see", "subject", "the", "this", "to", "under", "use", "with", "without", "work", "you"]
BUCKETS = 1 << 14
# Words in a passage, and from one passage to the next: every notice above lies whole in one.
WIDTH, STEP = 24, 6


@dataclass
class LicenseModel:
    """The fitted classifier, its classes by index, and the confidence that a family needs."""

    classifier: PipelineModel
    classes: list[str]
    least: float


def paragraph_words(paragraph: str | Column) -> Column:
    """Lower-case words, split at all ASCII characters but letters and digits."""
    return F.array_remove(F.split(F.lower(paragraph), r"[\x00-/:-`{-\x7F]+"), "")


def _telling(text: str) -> Column:
    """The distinct words of a notice that are not common ones."""
    return F.array_except(paragraph_words(F.lit(text)), F.array(*map(F.lit, COMMON)))


def _grams(words: Column) -> Column:
    """Single words and pairs of neighbours."""
    return F.concat(words, F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                                      lambda a, b: F.concat_ws(" ", a, b)))


def _paragraphs(docs: DataFrame, text_col: str) -> DataFrame:
    """Every line that has a word, with its number from 0 in its text."""
    # The words are split off inside the array, so that later steps don't compute them again.
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda line: F.struct(line.alias("line"), paragraph_words(line).alias("words")))
    return docs.select("*", F.posexplode(lines).alias("paragraph", "found")).select(
        *docs.columns, "paragraph", "found.line", "found.words").where(F.size("words") > 0)


def _passages(words: Column) -> Column:
    """The overlapping passages that cover a paragraph, with their first word; a short paragraph is one."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - (WIDTH - STEP + 1), F.lit(0)), F.lit(STEP))
    return F.transform(starts, lambda start: F.struct(start.alias("start"), F.slice(words, start + 1, F.lit(WIDTH)).alias("words")))


def _similarity(notices: Column, words: Column) -> Column:
    """The share of the telling words of the closest notice that are among ``words``."""
    return F.array_max(F.transform(notices, lambda notice: F.size(F.array_intersect(notice, words)) / F.size(notice)))


def train_license_model(docs: DataFrame, text_col: str = "text", max_paragraphs: int = 5_000) -> LicenseModel:
    """Fit the classifier against a passage each of about ``max_paragraphs`` paragraphs of ``docs`` at most.

    Those are taken from documents chosen by a hash of their text, and leave out passages
    that share two or more telling words with a notice.
    """
    spark = docs.sparkSession
    classes = [NONE, *NOTICES]
    texts = spark.createDataFrame([(float(classes.index(k)), n) for k, notices in NOTICES.items() for n in notices], "label double, line string")
    whole = texts.withColumn("words", paragraph_words("line"))
    # Notices also occur cut short or after other words.
    positive = whole.select("label", F.explode(F.array(
        F.col("words"), F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(3))), F.slice("words", 2, F.size("words")),
        F.concat(F.array(F.lit("copyright"), F.lit("by"), F.lit("the"), F.lit("authors")), F.col("words")))).alias("words")).where("size(words) > 2")
    telling = ["license", "licensed", "licence", "copyright", "permission", "redistribution", "released", "cc", "mit", "gnu", "apache", "mozilla"]
    filled = docs.select(text_col).where(F.length(text_col) > 0)
    share = min(1.0, max_paragraphs / 5 / max(filled.count(), 1))
    plain = _paragraphs(filled.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < int(1_000_000 * share)), text_col)
    passages = plain.select(_passages(F.col("words")).alias("passages"), F.xxhash64("words").alias("hash")).select(
        F.get("passages", F.pmod("hash", F.size("passages")).cast("int"))["words"].alias("words"))
    negative = passages.where(F.size(F.array_intersect("words", F.array(*map(F.lit, telling)))) < 2).select(
        F.lit(0.0).alias("label"), "words").limit(max_paragraphs)
    # Whole notices amid prose, which fills the passage before and after them.
    prose = negative.limit(40).select(F.slice(F.flatten(F.array_repeat("words", WIDTH)), 1, WIDTH).alias("prose"))
    before = F.pmod(F.xxhash64("words", "prose"), WIDTH + 1 - F.size("words")).cast("int")
    amid = whole.crossJoin(prose).withColumn("before", before).select("label", F.xxhash64("prose").alias("part"), F.slice(F.concat(
        F.slice("prose", F.lit(1), F.col("before")), "words", F.slice("prose", F.col("before") + 1, F.lit(WIDTH))), 1, WIDTH).alias("words"))
    # Notices weigh as much as plain passages together. Those amid the same prose are held out together.
    rows = positive.withColumns({"part": F.xxhash64("words"), "weight": F.lit(20.0)}).unionByName(amid.withColumn("weight", F.lit(2.0))).unionByName(
        negative.withColumns({"part": F.lit(0), "weight": F.lit(1.0)})).withColumn("grams", _grams(F.col("words"))).coalesce(2).cache()
    stages = [HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
              LogisticRegression(weightCol="weight", family="multinomial", regParam=1e-3, maxIter=30)]
    held_out = F.pmod("part", F.lit(4)) == 0
    trial = Pipeline(stages=stages).fit(rows.where(~held_out | (F.col("label") == 0)))
    sure = trial.transform(rows.where(held_out & (F.col("label") > 0))).where("prediction = label").select(
        F.array_max(vector_to_array("probability")).alias("p")).agg(F.percentile("p", F.lit(0.05))).first()[0]
    model = LicenseModel(Pipeline(stages=stages).fit(rows), classes, sure or 0.5)
    rows.unpersist()
    return model


def find_licenses(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text", overlap: float = 0.6) -> DataFrame:
    """One row per paragraph and licence family whose wording it has.

    Returns ``doc_id, paragraph, family, confidence, similarity, line``. The figures are those of
    the family's best passage; of passages that overlap only the best one counts. ``similarity`` is
    the share of the telling words of the family's closest notice that the passage holds; a family
    needs ``overlap`` of them. Null and empty texts have no paragraphs; repeated rows report each.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    telling = [_telling(text) for family in NOTICES.values() for text in family]
    vocabulary = F.array_distinct(F.flatten(F.array(*telling)))
    lines = _paragraphs(texts, "text").drop("text").where(F.arrays_overlap("words", vocabulary))
    # No passage further from all notices can be reported below, so only the others are scored.
    close = F.filter(_passages(F.col("words")), lambda passage: F.exists(
        F.array(F.array_intersect(passage["words"], vocabulary)), lambda held: _similarity(F.array(*telling), held) >= overlap / 2))
    passages = lines.withColumn("passage", F.explode(close)).select("row", "doc_id", "paragraph", "line", "passage.start", "passage.words")
    scored = model.classifier.transform(passages.withColumn("grams", _grams(F.col("words")))).where("prediction > 0")
    notices = F.create_map(*(x for family, texts in NOTICES.items() for x in (F.lit(family), F.array(*map(_telling, texts)))))
    guess = F.element_at(F.array(*map(F.lit, model.classes)), F.col("prediction").cast("int") + 1)
    found = scored.withColumn("guess", guess).withColumn("confidence", F.array_max(vector_to_array("probability"))).withColumn(
        "similarity", _similarity(notices[F.col("guess")], F.col("words")))
    sure = (F.col("confidence") >= model.least) & (F.col("similarity") >= overlap)
    # Without confirmation it still has to read like a licence at all.
    found = found.where(sure | (F.col("similarity") >= overlap / 2)).select("row", "doc_id", "paragraph", "line", F.struct(
        sure.alias("sure"), "similarity", "confidence", "start", F.when(sure, F.col("guess")).otherwise("unknown").alias("family")).alias("passage"))
    ranked = found.groupBy("row", "paragraph").agg(
        F.first("doc_id").alias("doc_id"), F.first("line").alias("line"), F.sort_array(F.collect_list("passage"), asc=False).alias("ranked"))
    apart = F.aggregate("ranked", F.slice("ranked", 1, 0), lambda kept, passage: F.when(
        F.exists(kept, lambda better: F.abs(better["start"] - passage["start"]) < WIDTH), kept).otherwise(F.concat(kept, F.array(passage))))
    best = F.filter("apart", lambda passage, k: ~F.exists(F.slice("apart", F.lit(1), k), lambda better: better["family"] == passage["family"]))
    return ranked.withColumn("apart", apart).withColumn("best", F.explode(best)).select(
        "doc_id", "paragraph", "best.family", "best.confidence", "best.similarity", "line")
