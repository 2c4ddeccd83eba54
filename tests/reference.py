"""Run reference SQL with DuckDB over a folder of Parquet tables, and compare results."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from importlib import resources

import duckdb


def reference_sql(package: str, name: str) -> str:
    """The text of ``<name>.sql`` shipped beside the code of ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def run_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        table = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def canonical(value):
    """A JSON-able form in which equal results from Spark and DuckDB compare equal."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return {k: canonical(v) for k, v in value.asDict(recursive=False).items()}
    if isinstance(value, dict):
        return {k: canonical(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [canonical(v) for v in value]
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    return value


def as_multiset(rows) -> list[str]:
    return sorted(json.dumps(canonical(list(r)), sort_keys=True, default=str) for r in rows)


def assert_same_rows(spark_df, sql: str, folder: str) -> int:
    """Assert that ``spark_df`` holds exactly the rows of ``sql`` (as a multiset)."""
    columns, expected = run_duckdb(sql, folder)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got = as_multiset(spark_df.collect())
    want = as_multiset(expected)
    if got != want:
        missing = [m[:300] for m in sorted(set(want) - set(got))[:3]]
        extra = [e[:300] for e in sorted(set(got) - set(want))[:3]]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}"
        )
    return len(got)
