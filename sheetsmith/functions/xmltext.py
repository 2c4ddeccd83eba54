"""XML snippet checks and text extraction.

Spark's ``xpath`` functions cannot serve here: they fail the whole task on malformed
input, and they return only the first piece of a text that mixes plain text and CDATA.
So each snippet is parsed once, inside Arrow-batched pandas UDFs, by the standard
library's expat parser (a C parser that enforces XML well-formedness). The helpers below
are plain functions so that they can be tested without Spark.

A *line* is a maximal run of character data (plain text and CDATA together, entities and
character references decoded, nothing trimmed, white-space-only runs kept) directly
inside an element reached by the element steps of a path such as ``/body/ul/li/text()``,
starting at the root element. A child element, comment or processing instruction ends a
run, so text inside ``<strong>`` is never a line of its ``<li>``.
"""

from __future__ import annotations

import sys
import xml.parsers.expat
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDFs below are shipped to the Python workers by value (their code, not a reference
# to this module), so executors need nothing installed beyond PySpark, pandas and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File checks, in the order they are applied.
EMPTY, ENCODING, MALFORMED, OK = "empty", "encoding", "malformed", "ok"

# The paths the product document reads.
BODY_TEXT = "/body/text()"
LIST_ITEM_TEXT = "/body/ul/li/text()"
FEATURE_NAME_TEXT = "/body/ul/li/strong/text()"


def path_steps(path: str) -> tuple[str, ...]:
    """``'/body/ul/li/text()'`` -> ``('body', 'ul', 'li')``."""
    parts = path.strip().split("/")
    if len(parts) < 3 or parts[0] != "" or parts[-1] != "text()" or not all(parts[1:-1]):
        raise ValueError(f"expected an absolute path of element steps ending in text(): {path!r}")
    return tuple(parts[1:-1])


def text_runs(data: bytes | str | None, paths: Sequence[tuple[str, ...]]) -> list[list[str]] | None:
    """The lines of each path, in document order; None if ``data`` is not well-formed."""
    if data is None:
        return None
    if isinstance(data, str):
        data = data.encode("utf-8", "surrogatepass")
    wanted: dict[tuple[str, ...], list[int]] = {}
    for i, steps in enumerate(paths):
        wanted.setdefault(tuple(steps), []).append(i)
    out: list[list[str]] = [[] for _ in paths]
    stack: list[str] = []
    buf: list[str] = []

    def flush(*_: object) -> None:
        text = "".join(buf)
        buf.clear()
        if text:
            for i in wanted.get(tuple(stack), ()):
                out[i].append(text)

    def start(name: str, _attrs: object) -> None:
        flush()
        stack.append(name)

    def end(_name: str) -> None:
        flush()
        stack.pop()

    parser = xml.parsers.expat.ParserCreate("UTF-8")
    parser.buffer_text = True
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = buf.append
    parser.CommentHandler = flush
    parser.ProcessingInstructionHandler = flush
    try:
        parser.Parse(data, True)
    except (xml.parsers.expat.ExpatError, ValueError):
        return None
    return out


def is_well_formed(data: bytes) -> bool:
    """True when ``data`` is one well-formed XML document (a leading BOM is allowed)."""
    parser = xml.parsers.expat.ParserCreate("UTF-8")
    try:
        parser.Parse(data, True)
    except (xml.parsers.expat.ExpatError, ValueError):
        return False
    return True


def file_status(data: bytes | None) -> str:
    """Classify a file's bytes: empty, encoding (not UTF-8), malformed, or ok."""
    if data is None or len(data) == 0:
        return EMPTY
    data = bytes(data)
    try:
        data.decode("utf-8")
    except UnicodeDecodeError:
        return ENCODING
    return OK if is_well_formed(data) else MALFORMED


# The parsing UDFs are deterministic, but are declared otherwise so that the optimizer
# never copies a call into a pushed-down filter: each file or snippet is parsed once.


@F.pandas_udf(T.StringType())
def _file_status(content: pd.Series) -> pd.Series:
    return content.map(file_status, na_action=None)


_file_status_udf = _file_status.asNondeterministic()


def xml_file_status(content: Column) -> Column:
    """Column: the check result of each file's bytes (see :func:`file_status`)."""
    return _file_status_udf(content)


def _lines_udf(paths: Sequence[str]):
    steps = [path_steps(p) for p in paths]
    if len(steps) == 1:

        @F.pandas_udf(T.ArrayType(T.StringType()))
        def one(content: pd.Series) -> pd.Series:
            return content.map(lambda c: None if (r := text_runs(c, steps)) is None else r[0])

        return one.asNondeterministic()
    schema = T.StructType(
        [T.StructField(f"p{i}", T.ArrayType(T.StringType())) for i in range(len(steps))]
    )

    @F.pandas_udf(schema)
    def many(content: pd.Series) -> pd.DataFrame:
        runs = [text_runs(c, steps) for c in content]
        return pd.DataFrame(
            {f"p{i}": [None if r is None else r[i] for r in runs] for i in range(len(steps))}
        )

    return many.asNondeterministic()


def xml_lines(content: Column, path: str) -> Column:
    """Column: the lines of ``path`` in each snippet; NULL when it is not well-formed."""
    return _lines_udf([path])(content)


def xml_line_sets(content: Column, paths: Sequence[str]) -> Column:
    """Column: a struct ``p0, p1, ...`` with the lines of each path, from one parse."""
    return _lines_udf(list(paths))(content)
