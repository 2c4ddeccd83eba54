"""Content import jobs against a row-by-row import of the same tables."""

from __future__ import annotations

import os
import re
from xml.dom import minidom

import pytest

from sheetsmith import jobs
from sheetsmith.plans import content_import as imp
from sheetsmith.session import run_dir
from sheetsmith.sources.catalog import Catalog
from tests import brute
from tests.conftest import data_dir

FOLDERS = {4: "MARKETING_TEXT", 5: "KEY_SELLING_POINTS", 10: "WHATS_IN_THE_BOX", 14: "PRODUCT_FEATURES"}
ROOT = "file:/srv/connector/digitalcontent"


def dom_ok(data: bytes) -> bool:
    try:
        minidom.parseString(data)
    except Exception:
        return False
    return True


def brute_checks(folder):
    """(contentguid, mediatypeid) -> (reason or None, normalised text or None)."""
    listing = brute.read(folder, "digital_content")
    files = {r.path: r for r in brute.read(folder, "content_files").itertuples()}
    manifest = {(r.contentguid, int(r.mediatypeid)) for r in listing.itertuples()
                if r.mediatypeid is not None and int(r.mediatypeid) in FOLDERS}
    out = {}
    for guid, mt in manifest:
        path = None if guid is None else f"{ROOT}/{FOLDERS[mt]}/{guid}.xml"
        f = files.get(path)
        reason, text = None, None
        if guid is None or len(guid) > 36:
            reason = "key"
        elif f is None or len(f.content) == 0:
            reason = "missing"
        else:
            data = bytes(f.content)
            try:
                decoded = data.decode("utf-8")
            except UnicodeDecodeError:
                reason = "encoding"
            else:
                if not dom_ok(data):
                    reason = "malformed"
                else:
                    text = re.sub(r"^<\?xml[ \t\r\n][^>]*\?>[ \t\r\n]*", "", decoded.removeprefix("\ufeff"))
        out[(guid, mt)] = (reason, text)
    return out


def stored(folder):
    return {r.contentguid: (r.mediatypeid, r.content) for r in brute.read(folder, "content_store").itertuples()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_import_appends_new_valid_rows(spark, name):
    folder = data_dir(name)
    checks, store = brute_checks(folder), stored(folder)
    got = {r.contentguid: (r.mediatypeid, r.content) for r in jobs.import_digital_content(spark, folder).collect()}
    valid_new = {}
    for (guid, mt), (reason, text) in checks.items():
        if reason is None and guid not in store:
            valid_new.setdefault(guid, []).append((mt, text))
    assert set(got) == set(store) | set(valid_new)
    for guid, row in store.items():
        assert got[guid] == row
    for guid, options in valid_new.items():
        assert got[guid] in options


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rejects_and_summary(spark, name):
    folder = data_dir(name)
    checks, store = brute_checks(folder), stored(folder)
    rejects = jobs.content_import_rejects(spark, folder).collect()
    got = {(r.contentguid, r.mediatypeid): r.reason for r in rejects if r.reason != "duplicate"}
    want = {k: reason for k, (reason, _) in checks.items() if reason and k[0] not in store}
    assert got == want
    valid_per_new = {}
    for (guid, _), (reason, _) in checks.items():
        if reason is None and guid not in store:
            valid_per_new[guid] = valid_per_new.get(guid, 0) + 1
    dups = {}
    for r in rejects:
        if r.reason == "duplicate":
            dups[r.contentguid] = dups.get(r.contentguid, 0) + 1
    assert dups == {g: n - 1 for g, n in valid_per_new.items() if n > 1}
    summary = {r.mediatypeid: r for r in jobs.content_import_summary(spark, folder).collect()}
    for mt in {k[1] for k in checks}:
        rows = [(k, v) for k, v in checks.items() if k[1] == mt]
        s = summary[mt]
        assert s.listed == len(rows)
        assert s.stored == sum(1 for k, _ in rows if k[0] in store)
        assert s.valid == sum(1 for _, v in rows if v[0] is None)
        assert s.valid + s.rejected == s.listed


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reload_and_changed_products(spark, name):
    folder = data_dir(name)
    checks, store = brute_checks(folder), stored(folder)
    got = {r.contentguid: (r.mediatypeid, r.content) for r in jobs.reload_digital_content(spark, folder).collect()}
    valid = {}
    for (guid, mt), (reason, text) in checks.items():
        if reason is None:
            valid.setdefault(guid, []).append((mt, text))
    assert set(got) == set(store) | set(valid)
    for guid in got:
        if guid in valid:
            assert got[guid] in valid[guid]
        else:
            assert got[guid] == store[guid]
    changed = {g for g, options in valid.items()
               if g not in store or any((mt, text) != store[g] for mt, text in options)}
    links = brute.read(folder, "content_links")
    want = {}
    for r in links.drop_duplicates().itertuples():
        if r.contentguid in changed:
            want.setdefault(r.prodid, set()).add(r.contentguid)
    got_products = {r.prodid: r.changed for r in jobs.changed_content_products(spark, folder).collect()}
    assert got_products == {p: len(ids) for p, ids in want.items()}


def test_strict_import_writes_nothing_when_a_file_is_rejected(spark):
    folder = data_dir("sf0.01")
    got = {r.contentguid: (r.mediatypeid, r.content) for r in jobs.import_digital_content_strict(spark, folder).collect()}
    assert got == stored(folder)


def _small_catalog(spark, files):
    t = spark.createDataFrame
    return Catalog(
        spark, None,
        digital_content=t([("G1", 4, None), ("G2", 10, None), ("G2", 10, None)], "contentguid string, mediatypeid int, url string"),
        content_store=t([("OLD", 4, "<body>old</body>")], "contentguid string, mediatypeid int, content string"),
        content_files=t(files, "path string, modification_time timestamp, length bigint, content binary"),
    )


def test_strict_import_loads_when_all_files_are_valid(spark):
    files = [(f"{ROOT}/MARKETING_TEXT/G1.xml", None, 14, bytearray(b"<body>x</body>")),
             (f"{ROOT}/WHATS_IN_THE_BOX/G2.xml", None, 30, bytearray(b"\xef\xbb\xbf<body><ul><li>y</li></ul></body>"))]
    catalog = _small_catalog(spark, files)
    folder = run_dir(spark, "strict-test")
    table = jobs.seed_content_table(catalog, folder)
    out = {r.contentguid: r.content for r in jobs.import_content(catalog, table, f"{folder}/q", strict=True).collect()}
    assert out == {"OLD": "<body>old</body>", "G1": "<body>x</body>", "G2": "<body><ul><li>y</li></ul></body>"}
    bad = _small_catalog(spark, files[:1])
    folder = run_dir(spark, "strict-test")
    table = jobs.seed_content_table(bad, folder)
    with pytest.raises(imp.ImportRejected):
        jobs.import_content(bad, table, f"{folder}/q", strict=True)
    assert [r.contentguid for r in imp.read_content_table(spark, table).collect()] == ["OLD"]
    assert not os.path.exists(f"{folder}/q".removeprefix("file:"))


def test_rerun_of_an_import_adds_nothing(spark):
    folder = data_dir("sf0.01")
    catalog = Catalog(spark, folder)
    work = run_dir(spark, "rerun-test")
    table = jobs.seed_content_table(catalog, work)
    first = jobs.import_content(catalog, table, f"{work}/q1").count()
    second = jobs.import_content(catalog, table, f"{work}/q2").count()
    assert first == second
    rows = imp.read_content_table(spark, table)
    assert rows.count() == rows.select("contentguid").distinct().count()


def test_refresh_equals_full_rebuild_over_reloaded_content(spark):
    folder = data_dir("sf0.01")
    refreshed = {r.prodid: r.document for r in jobs.refresh_changed_documents(spark, folder).collect()}
    catalog = Catalog(spark, folder)
    reloaded = jobs.reload_digital_content(spark, folder)
    out = run_dir(spark, "rebuild-test")
    rebuilt = {r.prodid: r.document for r in
               jobs.build_documents_to(catalog.replace(content_store=reloaded), out).collect()}
    assert refreshed.keys() == rebuilt.keys()
    assert {k: v for k, v in refreshed.items()} == rebuilt
