"""JSON object fragments: expanding members and merging fragments per key.

A merge joins the texts of whole fragments, and members are cut out of theirs, so order,
repeated names and values stay exactly as written. Text that is not exactly one JSON object
(arrays, scalars, invalid text, text behind the object) is quarantined by the merge and has no
members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetsmith.functions.jsontext import json_member_count, json_object_members
from sheetsmith.operators.relational import union_fragments


def json_members(events: DataFrame, key: str = "user_id", fragment: str = "props") -> DataFrame:
    """One row per top-level member of each object fragment, in order, repeats kept.

    Columns: event_id, the key, pos (1-based), name and value (the member's JSON text).
    """
    parsed = events.select("event_id", key, json_object_members(F.col(fragment)).alias("m"))
    members = parsed.select("event_id", key, F.posexplode("m").alias("pos", "m"))
    return members.select("event_id", key, (F.col("pos") + 1).cast("int").alias("pos"), "m.name", "m.value")


def checked_fragments(*tables: DataFrame, key: str = "user_id", fragment: str = "props") -> DataFrame:
    """Every fragment of ``tables`` with ``members``, their number: NULL if it is no JSON object.

    The merge and its rejects both start from this table, so store it and each text is parsed once.
    """
    rows = union_fragments(*[t.select(key, "event_id", fragment) for t in tables])
    return rows.withColumn("members", json_member_count(F.col(fragment)))


def fragment_rejects(checked: DataFrame, key: str = "user_id", fragment: str = "props") -> DataFrame:
    """Checked fragments that are present but not JSON objects: (key, event_id, fragment)."""
    return checked.where(F.col(fragment).isNotNull() & F.col("members").isNull()).select(key, "event_id", fragment)


def merge_fragments(checked: DataFrame, key: str = "user_id", fragment: str = "props") -> DataFrame:
    """Merge each key's object fragments into one object, members in order, repeats kept.

    Fragments of an earlier table come first, then they are ordered by event id, ties by
    fragment text. A key whose fragments hold no members gets NULL. Each fragment is one row of
    the aggregation: its text without the outer braces.
    """
    bare = F.regexp_extract(fragment, r"(?s)^\s*\{\s*(.*?)\s*\}\s*$", 1)
    bodies = checked.select(key, "ordinal", "event_id", fragment, F.when(F.col("members") > 0, bare).alias("body"))
    merged = bodies.groupBy(key).agg(
        F.expr(f"listagg(body, ',') WITHIN GROUP (ORDER BY ordinal, event_id, {fragment})").alias("body")
    )
    return merged.select(key, F.concat(F.lit("{"), F.col("body"), F.lit("}")).alias("merged"))
