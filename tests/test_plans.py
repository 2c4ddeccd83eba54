"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from sheetsmith import jobs
from sheetsmith.operators import images as img
from sheetsmith.operators import relational
from sheetsmith.operators import snippets as snip
from sheetsmith.operators.relational import decode_vocabulary
from sheetsmith.plans import content_import, documents
from sheetsmith.session import Scratch, materialize
from sheetsmith.sources.catalog import scan_catalog
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_snippet_section_parses_once_with_the_type_filter_in_the_scan(spark):
    plan = _plan(jobs.marketing_text(spark, data_dir("sf0.01")))
    assert plan.count("ArrowEvalPython") == 1
    scans = [line for line in plan.splitlines() if "content_store.parquet" in line]
    assert scans and all("EqualTo(mediatypeid,4)" in line for line in scans)
    assert all("ReadSchema: struct<contentguid:string,mediatypeid:int,content:string>" in line for line in scans)


def test_attribute_scans_are_pruned_and_filtered(spark):
    plan = _plan(jobs.pivot_image_attributes(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "content_meta.parquet" in line]
    assert len(scans) == 1 and "In(metaatrid, [3,4,7,8])" in scans[0]


def test_both_sides_of_the_links_join_come_straight_from_a_shuffle(spark):
    catalog = scan_catalog(spark, data_dir("sf0.01"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with Scratch(spark, "test") as scratch:
            renditions = img.pivot_image_attributes(catalog.content_meta, catalog.meta_values)
            listed = materialize(img.listed_renditions(catalog.digital_content, renditions), scratch.path("listed"))
            plan = _plan(img.product_image_renditions(catalog.content_links, listed))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    nodes = re.findall(r"(SortMergeJoin|Exchange|FileScan|Aggregate|Window)\b", plan)
    assert nodes == ["SortMergeJoin", "Exchange", "FileScan", "Exchange", "FileScan"]


def test_requested_ids_reach_the_scans(spark):
    with Scratch(spark, "test") as scratch:
        restricted = scan_catalog(spark, data_dir("sf0.01")).for_products(["a", "b"], scratch)
        assert "In(prodid, [a,b])" in _plan(restricted.main_specs)


def test_widest_renditions_join_only_on_product_and_image(spark):
    renditions = jobs.product_image_renditions(spark, data_dir("sf0.01"))
    plan = _plan(img.widest_renditions(renditions))
    keys = re.findall(r"(?:SortMergeJoin|BroadcastHashJoin) \[([^\]]*)\]", plan)
    widest = [k for k in keys if "imageid" in k]
    assert widest and all("width" not in k for k in widest)


def test_import_summary_moves_no_file_contents(spark):
    plan = jobs.content_import_summary(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[: plan.index("ArrowEvalPython")]
    assert "check#" in joined and not re.search(r"\bcontent#", joined)


def test_the_document_plan_parses_snippets_and_joins_links_once(spark):
    with Scratch(spark, "test") as scratch:
        table, _ = jobs.catalog_document_table(scan_catalog(spark, data_dir("sf0.01")), scratch)
        plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.count("content_store") <= 1
    # Once for the snippets, once for the images, once for the list of products.
    assert len(re.findall(r"Relation \[prodid#\d+,contentguid#\d+\]", plan)) == 3


def test_all_snippet_sections_at_once_equal_each_by_itself(spark):
    store, counts = jobs._snippet_inputs(spark, data_dir("odd"))
    together = snip.snippet_lists(store, counts).collect()
    for column, one, entries in (("mkt_lines", snip.marketing_text, "lines"), ("selling_points", snip.key_selling_points, "lines"),
                                 ("box_lines", snip.box_contents, "lines"), ("features", snip.product_features, "items")):
        assert {r.prodid: r[column] for r in together if r[column] is not None} == {r.prodid: r[entries] for r in one(store, counts).collect()}


def test_thumbnails_take_one_shuffle_and_no_join(spark):
    schema = "prodid string, contentguid string, url string, width int, height int, weight int, imageid string"
    plan = _plan(img.image_thumbnails(spark.createDataFrame([("P", "G", "u", 200, 1, 1, "i")], schema)))
    assert "Join" not in plan and len(re.findall(r"Exchange", plan)) == 1


def test_common_ids_are_broadcast_from_a_large_vocabulary(spark):
    lines = spark.range(20_000).selectExpr("concat('h', id % 3) as hdrid", "concat('b', id) as bodyid").union(
        spark.createDataFrame([(None, "b1"), ("gone", "b1")], "hdrid string, bodyid string"))
    vocab = spark.range(200_000).selectExpr("concat('b', id) as id", "concat('text ', id) as text").union(
        spark.createDataFrame([("h0", "zero"), ("h1", "one"), ("h1", "uno"), ("h2", None)], "id string, text string"))
    with Scratch(spark, "test") as scratch:
        lines, vocab = (materialize(table, scratch.path("stored")) for table in (lines, vocab))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
        try:
            decoded = decode_vocabulary(lines, vocab, [("hdrid", "name")], common=["hdrid"])
            counts = {r.name: r["count"] for r in decoded.groupBy("name").count().collect()}
            decoded.collect()
            plan = _plan(decoded)
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert counts == {"zero": 6667, "one": 6667, "uno": 6667, None: 6666}
    final = plan[: plan.index("Initial Plan")]
    assert final.index("BroadcastHashJoin [hdrid") < final.index("ShuffleQueryStage")


def test_references_are_checked_without_joins(spark):
    assert "Join" not in _plan(jobs.catalog_dangling_references(spark, data_dir("sf0.01")))


@pytest.mark.parametrize("bits", [64, relational.FILTER_BITS])
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_join_in_place_equals_a_plain_join(spark, monkeypatch, how, bits):
    monkeypatch.setattr(relational, "FILTER_BITS", bits)  # with 64 many ids share a bit
    rows = spark.range(60).selectExpr("if(id % 20 = 0, null, id % 50) as id", "concat('text ', id) as text")
    ids = spark.range(0, 90, 3).selectExpr("cast(if(id = 0, null, id) as int) as id")
    ids = ids.unionByName(ids)
    with Scratch(spark, "test") as scratch:
        got = relational.join_in_place(rows, ids, "id", scratch, how).collect()
    assert sorted(got, key=str) == sorted(rows.join(ids, "id", how).collect(), key=str) != []


def test_join_in_place_shuffles_no_rows_for_many_ids(spark):
    rows = spark.range(20_000).selectExpr("xxhash64(id) as id", "repeat('x', 100) as text")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        with Scratch(spark, "test") as scratch:
            ids = materialize(spark.range(0, 20_000, 2).selectExpr("xxhash64(id) as id"), scratch.path("ids"))
            assert "SortMergeJoin" in _plan(rows.join(ids, "id", "left_semi"))
            assert "SortMergeJoin" not in _plan(relational.join_in_place(rows, ids, "id", scratch))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_comparisons_shuffle_digests_and_no_texts(spark):
    docs = spark.createDataFrame([("A", "{}")], "prodid string, document string")
    content = spark.createDataFrame([("A", 4, "<a/>")], "contentguid string, mediatypeid int, content string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = _plan(documents.document_changes(docs, docs)), _plan(content_import.content_differences(content, content))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for plan in plans:  # the digest is taken below each shuffle
        assert re.search(r"Exchange hashpartitioning[^\n]*\n[^\n]*Project [^\n]*sha2", plan)


def test_opened_files_are_checked_against_a_stored_manifest(spark):
    catalog = scan_catalog(spark, data_dir("sf0.001"))
    with Scratch(spark, "test") as scratch:
        assert "digital_content.parquet" not in _plan(jobs._checked(catalog, "file:/none", catalog.content_store, scratch))
