"""Column helpers built from Spark's own expressions (no Python in the data path)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 32-bit integer text: optional surrounding white space, optional sign, decimal digits.
INTEGER_TEXT = r"^[ \t\n\r]*([+-]?[0-9]+)[ \t\n\r]*$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_text(col: Column | str) -> Column:
    """Read an integer text as INT; anything else (``75px``, ``400.0``, overflow) is NULL."""
    return F.regexp_extract(_col(col), INTEGER_TEXT, 1).try_cast("int")


def asc(col: Column | str) -> tuple[Column, bool]:
    """An ascending sort key, NULLs last."""
    return (_col(col), False)


def desc(col: Column | str) -> tuple[Column, bool]:
    """A descending sort key for numbers, NULLs last."""
    return (_col(col), True)


def _key_fields(keys: Sequence[tuple[Column, bool]]) -> list[Column]:
    fields: list[Column] = []
    for i, (col, descending) in enumerate(keys):
        fields.append(col.isNull().alias(f"n{i}"))
        fields.append((-(col.cast("long")) if descending else col).alias(f"k{i}"))
    return fields


def collect_sorted(order: Sequence[tuple[Column, bool]], value: Column) -> Column:
    """Aggregate: the group's ``value``s as an array in the given order.

    Sorting happens inside the array (``sort_array`` over a struct of sort keys and the
    value), so the order survives any shuffle. Each key contributes an is-null flag first,
    which puts NULLs last; descending numeric keys are negated as BIGINT. Strings compare
    by code point. Ties are broken by the value itself, so the result is deterministic.
    """
    keyed = F.struct(*_key_fields(order), value.alias("v"))
    return F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["v"])


def strip_outer(text: Column) -> Column:
    """Drop the first and last character of a text (the enclosing braces or brackets)."""
    return text.substr(F.lit(2), F.length(text) - 2)


def json_members_text(struct_col: Column) -> Column:
    """The fields of a struct rendered as JSON members, without the enclosing braces.

    NULL fields are kept as ``null``; field names become member names in field order.
    """
    return strip_outer(F.to_json(struct_col, {"ignoreNullFields": "false"}))


def json_string(col: Column) -> Column:
    """The JSON text of a string column (quoted and escaped); NULL stays NULL."""
    return F.when(col.isNotNull(), strip_outer(F.to_json(F.array(col))))


def xml_escape(col: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` the way XML text serialises them."""
    return F.replace(
        F.replace(F.replace(col, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
        F.lit(">"),
        F.lit("&gt;"),
    )
