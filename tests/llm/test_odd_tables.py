"""Corpus operators on empty tables, and licence families that the classifier has never seen.

All texts and addresses are made up for these tests.
"""

from __future__ import annotations

from sheetsmith.llm import decontamination, language, licenses, main_text, near_duplicates, packing, quality, secret_scan, sharding, url_filter
from sheetsmith.session import Scratch

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_empty_documents_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    with Scratch(spark, "empty") as scratch:
        found = {
            "leaks": decontamination.leaked_passages(docs, spark.createDataFrame([(1, "five words of one item")], "item_id long, text string")),
            "languages": docs.select(language.language("text", language.train_language_model(docs)).alias("found")),
            "sequences": packing.pack(docs),
            "shards": sharding.assign_shards(docs, sharding.tree(40), scratch),
            "duplicates": near_duplicates.near_duplicates(docs, scratch),
            "secrets": secret_scan.scan_secrets(docs, scratch),
            "quality": quality.judge_quality(docs, quality.train_ratio(docs, docs.select("doc_id"), scratch)),
            "licences": licenses.find_licenses(docs, licenses.train_license_model(docs)),
        }
        assert {name: df.count() for name, df in found.items()} == dict.fromkeys(found, 0)


def test_empty_pages_give_empty_results(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame([("block", "example.com", "/")], "verdict string, host string, path string")
    assert url_filter.judge_urls(pages, rules).isEmpty()
    assert pages.select(main_text.main_text("html", main_text.train_labeller(pages, layouts=50, rounds=1))).isEmpty()


def test_urls_without_rules_get_the_default(spark):
    pages = spark.createDataFrame([(1, "http://a.example/x"), (2, None)], "page_id long, url string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame([], "verdict string, host string, path string"), default="block")
    assert sorted((r.page_id, r.host, r.rule, r.verdict) for r in judged.collect()) == [(1, "a.example", None, "block"), (2, "", None, "block")]


# Notices of families that the classifier is not trained on.
UNSEEN = [
    "Released under the ISC License.", "Licensed under the Eclipse Public License, version 2.0.", "This program is released under the Artistic License 2.0.",
    "Distributed under the Boost Software License, Version 1.0.", "Released under the zlib license.", "Licensed under the European Union Public Licence, version 1.2.",
    "This file is released under the Microsoft Public License.", "Licensed under the SIL Open Font License, Version 1.1.",
    "Licensed under the Common Development and Distribution License, version 1.0.", "This work is licensed under the Academic Free License, version 3.0.",
    "Licensed under the PostgreSQL License.", "Licensed under the Open Data Commons Open Database License.",
]


def test_unseen_licences_are_never_taken_for_a_known_family(spark):
    plain = "The house by the river was old and nobody had a key to it when the rain fell on the roads of this town."
    docs = spark.createDataFrame(list(enumerate([*UNSEEN, *(f"{plain} {notice} {plain}" for notice in UNSEEN), *[plain] * 30])), "doc_id long, text string")
    found = [(r.doc_id, r.family) for r in licenses.find_licenses(docs, licenses.train_license_model(docs)).collect()]
    assert {family for _, family in found} == {"unknown"}
    assert all(k < 2 * len(UNSEEN) for k, _ in found)
    assert len({k for k, _ in found if k < len(UNSEEN)}) >= 0.75 * len(UNSEEN)
