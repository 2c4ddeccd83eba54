"""Continuous import of snippet files into the content table.

Files are read as a stream (any order, any split into micro-batches, late files
included: there is no watermark and no cut-off). Each micro-batch is joined with the
static manifest, checked like a batch import, and handled in ``foreachBatch``:

* rejected files are quarantined with their reason and batch id (a replayed batch may
  add its rows again; the quarantine is read as distinct rows);
* valid files become at most one row per new content id, anti-joined with the keys
  already in the content table, and appended.

The file source records which files each batch read in the checkpoint, so a restarted
query resumes where it stopped. A batch that is replayed after a failure finds its
rows already in the table and appends nothing, so no file is ever loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetsmith.plans import content_import as imp
from sheetsmith.session import Scratch, materialize
from sheetsmith.sources.content_files import open_files, qualified


def start_content_import(
    spark: SparkSession,
    files: DataFrame,
    manifest: DataFrame,
    table_path: str,
    checkpoint_path: str,
    quarantine_path: str,
    root: str | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the import of the streaming file listing ``files`` into ``table_path``.

    ``files`` has the columns of a binary file listing (path, modification_time, length,
    content); ``manifest`` is the static import manifest. If they come from download folders,
    ``root`` names these: listed files that the file source skips, because their names begin
    with ``_`` or ``.``, are then opened along with each batch until they are loaded. With ``available_now`` the
    query processes every file present and stops; otherwise it keeps watching.
    """
    manifest = manifest.select("contentguid", "mediatypeid", "path")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # A fresh scratch folder per attempt: a replayed batch never touches an earlier one.
        with Scratch(spark, f"stream-batch-{batch_id}") as scratch:
            if root is not None:
                skipped = imp.not_stored(manifest.where(F.col("contentguid").rlike("^[_.]")), imp.read_content_table(spark, table_path))
                batch = batch.unionByName(open_files(skipped, qualified(spark, root)))
            checked = materialize(imp.check_manifest(manifest, batch, how="inner"), scratch.path("checked"))
            current = imp.read_content_table(spark, table_path)
            rejects = imp.import_rejects(imp.not_stored(checked, current)).withColumn("batch", F.lit(batch_id))
            imp.write_rejects(rejects, f"{quarantine_path}/rejects")
            imp.append_content(spark, checked, table_path)

    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
