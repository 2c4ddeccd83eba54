"""Measurements, product families and the search index."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import regex

from sheetsmith import jobs
from sheetsmith.operators.families import connected_groups
from sheetsmith.operators.measurements import measured_specifications
from sheetsmith.operators.search_index import find_term, read_index, term_counts, write_index
from sheetsmith.session import Scratch, run_dir
from sheetsmith.sources.catalog import scan_catalog
from tests.conftest import data_dir


def test_measurements_are_whole_values(spark):
    values = {
        "10 in": (25.4, "cm"), " 5mm ": (0.5, "cm"), "2.50  lbs": (1.133980925, "kg"), "3.2GHz": (3200.0, "MHz"), "7 Watt": (7.0, "W"), "7 Wh": (7.0, "Wh"),
        "10 IN": None, "10 in\n": None, "1,000 mm": None, ".5 kg": None, "5. kg": None, "-1 V": None, "10 x 5 cm": None, "5 kg": None, "": None, None: None,
    }
    rows = [("p", "n", v) for v in values] * 2 + [(None, "n", "1 V"), ("p", None, "1 V")]
    found = measured_specifications(spark.createDataFrame(rows, "prodid string, name string, value string")).collect()
    assert len(found) == len({r.value for r in found})
    assert {r.value: (pytest.approx(r.amount), r.unit) for r in found} == {v: m for v, m in values.items() if m}


def _brute_groups(links):
    """Smallest member reachable, by merging sets."""
    group = {m: {m} for m, h in links if m is not None and h is not None}
    hubs = {}
    for member, hub in links:
        if member is None or hub is None:
            continue
        first = hubs.setdefault(hub, member)
        if group[first] is not group[member]:
            merged = group[first] | group[member]
            group |= dict.fromkeys(merged, merged)
    return {m: min(g) for m, g in group.items()}


@pytest.mark.parametrize("shape", ["random", "chain", "shuffled chain", "stars", "one hub", "empty"])
def test_connected_groups(spark, shape):
    rng = random.Random(7)
    names = [f"m{i:03}" for i in range(120)]
    if shape == "random":
        links = [(rng.choice(names), f"h{rng.randrange(90)}") for _ in range(150)] + [(None, "h1"), ("m000", None), (None, None)]
    elif shape == "empty":
        links = []
    elif shape == "one hub":
        links = [(m, "h") for m in names] * 2
    elif shape == "stars":  # a large middle between small ends, chained
        links = [(m, f"h{i // 3}") for i, m in enumerate(names)] + [(names[-1 - i], f"h{i // 2}") for i in range(40)]
    else:
        if shape == "shuffled chain":
            rng.shuffle(names)
        links = [(m, f"h{i + k}") for i, m in enumerate(names) for k in (0, 1)]
    with Scratch(spark, "groups") as scratch:
        found = dict(map(tuple, connected_groups(spark.createDataFrame(links, "member string, hub string"), scratch).collect()))
    expected = _brute_groups(links)
    assert {m: found.get(m, m) for m in expected} == expected
    assert found.keys() <= expected.keys()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_index_holds_the_words_of_the_documents(spark, folder):
    expected = Counter()
    for row in jobs.product_document_table(spark, data_dir(folder)).collect():
        items = [*(row.features or []), *(row.main_items or []), *(i for b in row.ext_blocks or [] for i in b["items"])]
        texts = [row.description, *(row.mkt_lines or []), *(row.box_lines or []), *(b.head for b in row.ext_blocks or []), *(t for i in items for t in i)]
        expected.update((term.lower(), row.prodid) for text in texts if text for term in regex.findall(r"[\p{L}\p{M}\p{N}]+", text))
    found = {(r.term, r.prodid): r.occurrences for r in jobs.product_search_index(spark, data_dir(folder)).collect()}
    assert found == expected


def test_a_search_reads_one_folder_of_the_index(spark):
    texts = spark.createDataFrame(
        [("p1", ["USB-C, usb", None]), ("p1", ["Café"]), ("p2", ["usb cafe"]), ("p3", None), (None, ["usb"])], "prodid string, texts array<string>")
    path = run_dir(spark, "index-test")
    with Scratch(spark, "index-test") as scratch:
        write_index(term_counts(texts), path, scratch, buckets=8)
    assert read_index(spark, path).count() == 5
    hits = find_term(spark, path, "Usb", buckets=8)
    assert sorted(map(tuple, hits.collect())) == [("p1", 2), ("p2", 1)]
    plan = hits._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "PushedFilters: [IsNotNull(term), EqualTo(term,usb)]" in plan
    assert find_term(spark, path, "CAFÉ", buckets=8).collect()[0].prodid == "p1"
    assert find_term(spark, path, "absent", buckets=8).isEmpty()


def test_terms_are_counted_where_the_texts_of_a_product_lie(spark):
    texts = spark.createDataFrame([("p1", ["usb"]), ("p2", ["usb hub"]), ("p1", ["USB"])], "prodid string, texts array<string>")
    counts = term_counts(texts)
    assert sorted(map(tuple, counts.collect())) == [("hub", "p2", 1), ("usb", "p1", 2), ("usb", "p2", 1)]
    plan = term_counts(texts)._jdf.queryExecution().executedPlan().toString()
    # Texts are shuffled by product, and the many pairs of term and product are not.
    assert plan.count("Exchange") == 1 and plan.index("Exchange hashpartitioning(prodid") > plan.rindex("Generate explode")


def test_an_empty_catalog_gives_an_empty_index(spark):
    path = run_dir(spark, "index-test")
    with Scratch(spark, "index-test") as scratch:
        write_index(term_counts(spark.createDataFrame([], "prodid string, texts array<string>")), path, scratch, buckets=8)
    assert read_index(spark, path).isEmpty()


def test_single_products_are_families(spark):
    catalog = scan_catalog(spark, data_dir("odd"))
    ids = {r.prodid for t in (catalog.content_links, catalog.std_descriptions, catalog.main_specs, catalog.ext_specs)
           for r in t.select("prodid").collect() if r.prodid is not None}
    assert sorted(r.prodid for r in jobs.product_families(spark, data_dir("odd")).collect()) == sorted(ids)
