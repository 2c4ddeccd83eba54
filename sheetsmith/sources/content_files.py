"""Downloaded snippet files: the import manifest, the file listing and file checks.

The content connector downloads one XML file per snippet into a folder per media type,
``<root>/<FOLDER>/<contentguid>.xml``. A file listing has the columns of Spark's
``binaryFile`` source (path, modification_time, length, content), so a listing table and
a live folder scan are interchangeable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.functions.xmltext import xml_file_status
from sheetsmith.operators.relational import distinct_content, filter_media

# Default download root of the content connector.
CONNECTOR_ROOT = "file:/srv/connector/digitalcontent"

# Download folder of each imported snippet media type.
MEDIA_FOLDERS: dict[int, str] = {
    4: "MARKETING_TEXT",
    5: "KEY_SELLING_POINTS",
    10: "WHATS_IN_THE_BOX",
    14: "PRODUCT_FEATURES",
}

FILE_COLUMNS = ["path", "modification_time", "length", "content"]


def content_path(
    contentguid: Column, mediatypeid: Column, root: str, folders: Mapping[int, str] = MEDIA_FOLDERS
) -> Column:
    """The expected file path of a snippet; NULL for an unmapped type or a NULL id.

    ``concat`` (not ``concat_ws``) so that a NULL part makes the whole path NULL.
    """
    folder = None
    for mediatype, name in folders.items():
        folder = (F.when if folder is None else folder.when)(mediatypeid == mediatype, F.lit(name))
    return F.concat(F.lit(root.rstrip("/") + "/"), folder, F.lit("/"), contentguid, F.lit(".xml"))


def import_manifest(
    digital_content: DataFrame, root: str = CONNECTOR_ROOT, folders: Mapping[int, str] = MEDIA_FOLDERS
) -> DataFrame:
    """The distinct snippet files to import: (contentguid, mediatypeid, path)."""
    listed = distinct_content(
        filter_media(digital_content, list(folders)), ["contentguid", "mediatypeid"]
    )
    return listed.withColumn(
        "path", content_path(F.col("contentguid"), F.col("mediatypeid"), root, folders)
    )


# The columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


# The file source ignores files that are older than the newest one by more than this.
NO_FILE_AGE_LIMIT = "36500d"


def _as_listing(files: DataFrame) -> DataFrame:
    return files.withColumnRenamed("modificationTime", "modification_time").select(*FILE_COLUMNS)


def qualified(spark: SparkSession, root: str) -> str:
    """``root`` as the file source names it in its paths, with a scheme."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


# Of files opened by path, how many a task opens and how many bytes of them it holds at once.
FILES_PER_TASK = 1000
OPENED_BYTES = 16 << 20


def _opener(root: str):
    """Reads the files at given paths below ``root`` on an executor."""
    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, base = fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", root))
        kind = pa.schema([("path", pa.string()), ("modification_time", pa.timestamp("us", "UTC")), ("length", pa.int64()), ("content", pa.binary())])
        rows, held = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                place = path[len(root) :]
                # An id with a slash must not lead out of its folder.
                info = system.get_file_info(base + place) if place.count("/") == 2 else None
                if info is None or info.type != fs.FileType.File:
                    continue
                with system.open_input_stream(base + place) as stream:
                    content = stream.read()
                rows.append({"path": path, "modification_time": info.mtime, "length": len(content), "content": content})
                held += len(content)
                if held > OPENED_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, kind)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, kind)

    return opened


def open_files(manifest: DataFrame, root: str) -> DataFrame:
    """The files of a manifest as a listing, opened by the executors at exactly their paths.

    No folder is listed, so the work grows with the manifest and not with what was ever
    downloaded, and names that begin with ``_`` or ``.``, which Spark's file source skips, count
    like others. Missing files give no row. ``root`` is the manifest's root with its scheme (see
    :func:`qualified`); pyarrow must know that kind of store: a local or mounted folder, HDFS, S3
    or GCS.
    """
    paths = manifest.select("path").where(F.col("path").isNotNull()).distinct()
    tasks = paths.count() // FILES_PER_TASK + 1
    return paths.repartition(tasks, "path").mapInArrow(
        _opener(root.rstrip("/")), "path string, modification_time timestamp, length bigint, content binary")


def scan_download_folder(spark: SparkSession, root: str = CONNECTOR_ROOT) -> DataFrame:
    """Scan the download folders as a file listing (whole files, read by the executors).

    It shows what is there, expected or not, but for names that begin with ``_`` or ``.``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xml")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return _as_listing(files)


def watch_download_folder(spark: SparkSession, root: str = CONNECTOR_ROOT) -> DataFrame:
    """The download folders as a stream of arriving files (``*.xml`` only, so partial
    downloads are picked up once renamed). However old a file is when it arrives, it counts.
    Spark's file source skips names that begin with ``_`` or ``.``; the import opens those itself.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFileAge", NO_FILE_AGE_LIMIT)
        .option("pathGlobFilter", "*.xml")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return _as_listing(files)


def ingest_files(manifest: DataFrame, files: DataFrame, how: str = "left") -> DataFrame:
    """Attach each manifest row to the file at exactly its path.

    status is 'found' for a non-empty file, 'empty' for a zero-byte one and 'missing'
    when there is none; every manifest row appears once. With ``how="inner"`` only rows
    whose file is present are returned (files arriving in a stream).
    """
    listing = files.select(*FILE_COLUMNS)
    joined = manifest.join(listing, "path", how)
    status = (
        F.when(F.col("length").isNull(), F.lit("missing"))
        .when(F.col("length") == 0, F.lit("empty"))
        .otherwise(F.lit("found"))
    )
    return joined.select(
        "contentguid", "mediatypeid", "path", status.alias("status"),
        "modification_time", "length", "content",
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Classify every file: empty, encoding (not UTF-8), malformed (not one XML document), ok."""
    return files.select("path", xml_file_status(F.col("content")).alias("status"))


def stray_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Files that no manifest row expects (partial downloads, wrong names or folders)."""
    expected = manifest.select("path").where(F.col("path").isNotNull())
    return files.join(expected, "path", "left_anti").select("path", "modification_time", "length")
