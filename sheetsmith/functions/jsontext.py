"""Members of JSON object texts, with every value as it was written.

Spark's readers turn values into types of their own, which changes long numbers and refuses nested
objects that repeat a name. Here the standard library's scanner only tells where each value ends,
and the value is the text up to there. The UDFs are Arrow-batched; the helper is a plain function
so that it can be tested without Spark.
"""

from __future__ import annotations

import re
import sys
from json.decoder import JSONDecoder, scanstring

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers get this module by value, as they do the XML helpers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBERS = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def object_members(text: str | None) -> list[tuple[str, str]] | None:
    """``(name, value)`` of each top-level member in order; None unless ``text`` is exactly one JSON object.

    Values nested too deeply for the scanner (some thousand levels) count as no JSON.
    """
    # Numbers are read as floats only because very long integers would be refused.
    value_end = JSONDecoder(parse_int=float, parse_constant=_refuse).scan_once
    space = re.compile(r"[ \t\n\r]*").match
    found: list[tuple[str, str]] = []
    try:
        at = space(text).end()
        more = text[at] == "{"
        if not more:
            return None
        at = space(text, at + 1).end()
        if text[at] == "}":
            more, at = False, at + 1
        while more:
            if text[at] != '"':
                return None
            name, at = scanstring(text, at + 1, True)
            at = space(text, at).end()
            if text[at] != ":":
                return None
            start = space(text, at + 1).end()
            _, end = value_end(text, start)
            found.append((name.encode("utf-8", "replace").decode(), text[start:end]))
            at = space(text, end).end()
            if text[at] not in ",}":
                return None
            more = text[at] == ","
            at = space(text, at + 1).end() if more else at + 1
        return found if space(text, at).end() == len(text) else None
    except (ValueError, IndexError, TypeError, StopIteration, RecursionError):
        return None


# Declared non-deterministic so that the optimizer never copies a call into a filter.


@F.arrow_udf(MEMBERS)
def _members(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
    return pa.array([found and [{"name": name, "value": value} for name, value in found] for found in map(object_members, texts.to_pylist())], kind)


@F.arrow_udf(T.IntegerType())
def _count(texts: pa.Array) -> pa.Array:
    return pa.array([None if found is None else len(found) for found in map(object_members, texts.to_pylist())], pa.int32())


_members_udf, _count_udf = _members.asNondeterministic(), _count.asNondeterministic()


def json_object_members(text: Column) -> Column:
    """The members of a JSON object text in order; NULL if it is none."""
    return _members_udf(text)


def json_member_count(text: Column) -> Column:
    """How many members a JSON object text has; NULL if it is none."""
    return _count_udf(text)
