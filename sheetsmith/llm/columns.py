"""Column expressions that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_count(text: str | Column) -> Column:
    """The number of words of a text, parted by spaces and the ASCII controls 9 to 13; null has none."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.translate(marks, " \t\n\x0b\f\r", "")).cast("bigint")
