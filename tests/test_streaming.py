"""The continuous import over a real download folder, with a restart between arrivals."""

from __future__ import annotations

import os
import tempfile
import time

from sheetsmith.plans import content_import as imp
from sheetsmith.session import run_dir
from sheetsmith.sources.content_files import import_manifest, watch_download_folder
from sheetsmith.streaming.content_import import start_content_import

GUIDS = ["1" * 36, "2" * 36, "3" * 36, "4" * 36, "5" * 36]


def _write(root, folder, name, data):
    os.makedirs(os.path.join(root, folder), exist_ok=True)
    with open(os.path.join(root, folder, name), "wb") as f:
        f.write(data)


def test_stream_import_survives_restart_and_loads_each_file_once(spark):
    local_root = tempfile.mkdtemp(prefix="downloads-")
    root = "file:" + local_root
    listing = spark.createDataFrame(
        [(GUIDS[0], 4, None), (GUIDS[1], 10, None), (GUIDS[2], 14, None), (GUIDS[3], 4, None), (GUIDS[4], 4, None),
         ("_A", 4, None), (".A", 10, None)],
        "contentguid string, mediatypeid int, url string",
    )
    manifest = import_manifest(listing, root)
    folder = run_dir(spark, "stream-test")
    table = f"{folder}/content"
    imp.write_content_table(
        spark.createDataFrame([(GUIDS[3], 4, "<body>stored</body>")], "contentguid string, mediatypeid int, content string"),
        table,
    )

    def run():
        query = start_content_import(
            spark, watch_download_folder(spark, root), manifest, table,
            f"{folder}/checkpoint", f"{folder}/quarantine", root=root, available_now=True,
        )
        query.awaitTermination()

    _write(local_root, "MARKETING_TEXT", f"{GUIDS[0]}.xml", b"<body>first</body>")
    _write(local_root, "WHATS_IN_THE_BOX", f"{GUIDS[1]}.xml", b"<body>cut")
    _write(local_root, "MARKETING_TEXT", f"{GUIDS[3]}.xml", b"<body>newer</body>")
    run()
    # Spark's file source skips such names.
    _write(local_root, "MARKETING_TEXT", "_A.xml", b"<body>a</body>")
    _write(local_root, "WHATS_IN_THE_BOX", ".A.xml", b"<body>b</body>")
    # Files that arrive after the stop, including a late valid file for the rejected id.
    _write(local_root, "PRODUCT_FEATURES", f"{GUIDS[2]}.xml", b"\xef\xbb\xbf<body><ul><li>x</li></ul></body>")
    _write(local_root, "WHATS_IN_THE_BOX", f"{GUIDS[1].lower()}.xml", b"<body>stray</body>")
    # One was modified long before the newest file seen so far.
    _write(local_root, "MARKETING_TEXT", f"{GUIDS[4]}.xml", b"<body>old</body>")
    old = time.time() - 60 * 86_400
    os.utime(os.path.join(local_root, "MARKETING_TEXT", f"{GUIDS[4]}.xml"), (old, old))
    run()
    run()
    rows = {r.contentguid: (r.mediatypeid, r.content) for r in imp.read_content_table(spark, table).collect()}
    assert rows == {
        GUIDS[0]: (4, "<body>first</body>"),
        GUIDS[2]: (14, "<body><ul><li>x</li></ul></body>"),
        GUIDS[3]: (4, "<body>stored</body>"),
        GUIDS[4]: (4, "<body>old</body>"),
        "_A": (4, "<body>a</body>"),
        ".A": (10, "<body>b</body>"),
    }
    rejects = spark.read.parquet(f"{folder}/quarantine/rejects").collect()
    assert [(r.contentguid, r.reason) for r in rejects] == [(GUIDS[1], "malformed")]


def test_batch_scan_of_a_download_folder(spark):
    from sheetsmith.sources.content_files import ingest_files, scan_download_folder, validate_files

    local_root = tempfile.mkdtemp(prefix="downloads-")
    root = "file:" + local_root
    _write(local_root, "MARKETING_TEXT", f"{GUIDS[0]}.xml", b"<body>first</body>")
    _write(local_root, "MARKETING_TEXT", f"{GUIDS[1]}.xml", b"caf\xe9")
    _write(local_root, "MARKETING_TEXT", f"{GUIDS[2]}.xml.part", b"<body>partial")
    files = scan_download_folder(spark, root)
    assert sorted((os.path.basename(r.path), r.status) for r in validate_files(files).collect()) == [
        (f"{GUIDS[0]}.xml", "ok"), (f"{GUIDS[1]}.xml", "encoding"),
    ]
    listing = spark.createDataFrame([(GUIDS[0], 4, None), (GUIDS[2], 4, None)], "contentguid string, mediatypeid int, url string")
    status = {r.contentguid: r.status for r in ingest_files(import_manifest(listing, root), files).collect()}
    assert status == {GUIDS[0]: "found", GUIDS[2]: "missing"}
