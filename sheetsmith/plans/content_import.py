"""Importing snippet files into the content table.

Every manifest row is checked once: the content id must be a non-NULL key of at most 36
characters, and the file at exactly its expected path must exist, be non-empty, be valid
UTF-8 and be one well-formed XML document. Rows that fail are quarantined with the first
failing reason; valid rows are loaded as decoded text (without a leading byte-order mark
and XML declaration).

The content table is a Parquet folder partitioned by media type. Appending is idempotent:
new rows are anti-joined with the keys already in the table, so re-running a stopped or
failed import adds nothing twice. An upsert writes the merged table to a new folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetsmith.functions.xmltext import EMPTY, ENCODING, MALFORMED, xml_file_status
from sheetsmith.sources.catalog import CONTENT_TABLE_SCHEMA

# Longest content id the content table accepts.
KEY_LENGTH = 36

# Reject reasons: key, missing, encoding and malformed (checked in that order), and
# duplicate for the extra valid rows of one new content id.
KEY, MISSING, DUPLICATE = "key", "missing", "duplicate"

CONTENT_COLUMNS = ["contentguid", "mediatypeid", "content"]
REJECT_COLUMNS = ["contentguid", "mediatypeid", "path", "reason"]


class ImportRejected(RuntimeError):
    """A strict import found rejected files and wrote nothing."""

    def __init__(self, rejected: int):
        super().__init__(f"{rejected} listed snippet file(s) cannot be loaded; nothing was written")
        self.rejected = rejected


# A byte-order mark at the start of a decoded text.
BYTE_ORDER_MARK = "\ufeff"


def normalised_text(content: Column) -> Column:
    """Decoded file text without one leading byte-order mark and XML declaration."""
    text = F.regexp_replace(content.cast("string"), "^" + BYTE_ORDER_MARK, "")
    return F.regexp_replace(text, r"^<\?xml[ \t\r\n][^>]*\?>[ \t\r\n]*", "")


def check_manifest(manifest: DataFrame, files: DataFrame, how: str = "left") -> DataFrame:
    """Each manifest row with its first failing reason (NULL when valid) and its text.

    Columns: contentguid, mediatypeid, path, reason, content (text, valid rows only).
    With ``how="inner"`` only manifest rows whose file is among ``files`` are checked.
    Every file is checked where it is read. The join carries its text only if the caller uses
    that column, so a summary moves no contents.
    """
    found = files.select("path", "content", xml_file_status(F.col("content")).alias("check"))
    joined = manifest.join(found, "path", how)
    key_ok = F.col("contentguid").isNotNull() & (F.length("contentguid") <= KEY_LENGTH)
    reason = (
        F.when(~key_ok, F.lit(KEY))
        .when(F.col("check").isNull() | (F.col("check") == EMPTY), F.lit(MISSING))
        .when(F.col("check") == ENCODING, F.lit(ENCODING))
        .when(F.col("check") == MALFORMED, F.lit(MALFORMED))
    )
    checked = joined.withColumn("reason", reason)
    return checked.select(
        "contentguid", "mediatypeid", "path", "reason",
        F.when(F.col("reason").isNull(), normalised_text(F.col("content"))).alias("content"),
    )


def _place(*keys: str | Column) -> Column:
    """The place of a row among those with equal ``keys``; of valid rows the first is loaded."""
    return F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.asc_nulls_last("mediatypeid"), F.asc_nulls_last("path")))


def load_winners(checked: DataFrame) -> DataFrame:
    """One valid row per content id: the lowest media type wins, deterministically."""
    return checked.where("reason is null").withColumn("place", _place("contentguid")).where("place = 1").select(*CONTENT_COLUMNS)


def stored_keys(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """The content ids of ``candidates`` that ``stored`` already holds.

    The stored table's key column is semi-joined with the (usually much smaller) candidate
    ids, so a micro-batch checks its own ids against the table, broadcast when small,
    instead of gathering every stored key.
    """
    wanted = candidates.select("contentguid").where(F.col("contentguid").isNotNull()).distinct()
    return stored.select("contentguid").join(wanted, "contentguid", "left_semi").distinct()


def not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows whose content id ``stored`` does not hold yet."""
    return rows.join(stored_keys(stored, rows), "contentguid", "left_anti")


def import_rejects(checked: DataFrame) -> DataFrame:
    """Checked rows of new content ids that an append cannot load, with the reason.

    Of several valid rows of one content id, all but the loaded one are duplicates.
    """
    reason = F.coalesce("reason", F.when(F.col("place") > 1, F.lit(DUPLICATE)))
    ranked = checked.select(*REJECT_COLUMNS).withColumn("place", _place("contentguid", F.col("reason").isNull()))
    return ranked.withColumn("reason", reason).where("reason is not null").select(*REJECT_COLUMNS)


def new_content(checked: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows an append loads: winners whose content id is not stored yet."""
    valid = checked.where(F.col("reason").isNull())
    return load_winners(not_stored(valid, stored))


def reloaded_content(checked: DataFrame, stored: DataFrame) -> DataFrame:
    """The content table after an upsert: valid files replace stored rows, others stay."""
    winners = load_winners(checked)
    kept = stored.select(*CONTENT_COLUMNS).join(winners.select("contentguid"), "contentguid", "left_anti")
    return kept.unionByName(winners)


def import_summary(checked: DataFrame, stored: DataFrame) -> DataFrame:
    """Per media type: listed, already stored, valid and rejected manifest rows."""
    keys = stored.select("contentguid").distinct().withColumn("is_stored", F.lit(1))
    joined = checked.join(keys, "contentguid", "left")
    return joined.groupBy("mediatypeid").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count("is_stored").alias("stored"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )


def changed_content(checked: DataFrame, stored: DataFrame) -> DataFrame:
    """Content ids with a valid file that are new, or differ in text or media type from the stored row."""
    row = F.struct("mediatypeid", "content")
    valid = checked.where(F.col("reason").isNull()).select("contentguid", row.alias("listed"))
    joined = valid.join(stored.select("contentguid", row.alias("stored")), "contentguid", "left")
    return joined.where(~F.col("listed").eqNullSafe(F.col("stored"))).select("contentguid").distinct()


def changed_content_products(changed: DataFrame, content_links: DataFrame) -> DataFrame:
    """Products linked to changed content, with the number of distinct changed ids."""
    linked = content_links.select("prodid", "contentguid").join(changed, "contentguid", "inner")
    return linked.groupBy("prodid").agg(F.countDistinct("contentguid").alias("changed"))


def content_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Content ids whose row (media type or text) differs between two content tables.

    Texts are compared by their SHA-256 digests, so the join does not move them.
    """
    row = F.struct("mediatypeid", F.unhex(F.sha2("content", 256)))
    b = before.select("contentguid", row.alias("b"))
    a = after.select("contentguid", row.alias("a"))
    joined = b.join(a, "contentguid", "full_outer")
    return joined.where(~F.col("a").eqNullSafe(F.col("b"))).select("contentguid").distinct()


# ---------------------------------------------------------------- the content table


def read_content_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a content table folder written by :func:`write_content_table`."""
    return spark.read.schema(CONTENT_TABLE_SCHEMA).parquet(path).select(*CONTENT_COLUMNS)


def write_content_table(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write content rows partitioned by media type (NULL types get their own partition)."""
    rows.select(*CONTENT_COLUMNS).write.mode(mode).option("compression", "zstd").partitionBy("mediatypeid").parquet(path)


def append_content(spark: SparkSession, checked: DataFrame, table_path: str) -> DataFrame:
    """Append the new valid rows to the content table at ``table_path``; return them.

    Idempotent: the rows are anti-joined with the table's current keys first.
    """
    current = read_content_table(spark, table_path)
    rows = new_content(checked, current)
    write_content_table(rows, table_path, mode="append")
    return rows


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Add reject rows to the quarantine at ``path`` (an append-only log).

    Nothing already there is removed; a replayed stream batch may add its rows again, so
    readers take distinct rows.
    """
    rejects.write.mode("append").parquet(path)


def compact_content_table(spark: SparkSession, table_path: str, out_path: str) -> DataFrame:
    """Rewrite the content table at ``table_path`` with few large files, at ``out_path``.

    Rows stay as they are and so does the partitioning by media type. Adaptive execution
    merges the rows of small media types and splits large ones into files of about the
    session's advisory partition size. ``out_path`` must not exist yet; it replaces the old
    folder, which stays complete, so a run that stops half-way loses nothing. Readers and
    imports move to ``out_path`` afterwards; no import may append to the old folder meanwhile.
    """
    rows = read_content_table(spark, table_path)
    write_content_table(rows.hint("rebalance", F.col("mediatypeid")), out_path)
    return read_content_table(spark, out_path)
