"""Independent, single-machine versions of the queries, for checking the Spark plans.

XML lines are taken from a DOM tree (adjacent text and CDATA nodes merged into runs),
not from parser events as the library does; everything else is plain Python over rows.
"""

from __future__ import annotations

import json
from itertools import zip_longest
from xml.dom import minidom

import pandas as pd


def dom_lines(content, steps):
    """Lines of the element path ``steps`` in one snippet, or None if not well-formed."""
    if content is None:
        return None
    data = content.encode("utf-8") if isinstance(content, str) else bytes(content)
    try:
        doc = minidom.parseString(data)
    except Exception:
        return None
    root = doc.documentElement
    if root.tagName != steps[0]:
        return []
    nodes = [root]
    for name in steps[1:]:
        nodes = [
            c for n in nodes for c in n.childNodes
            if c.nodeType == c.ELEMENT_NODE and c.tagName == name
        ]
    lines = []
    for n in nodes:
        run = ""
        for c in n.childNodes:
            if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE):
                run += c.data
            else:
                if run:
                    lines.append(run)
                run = ""
        if run:
            lines.append(run)
    return lines


BODY = ("body",)
ITEMS = ("body", "ul", "li")
NAMES = ("body", "ul", "li", "strong")


def read(folder, table):
    df = pd.read_parquet(f"{folder}/{table}.parquet")
    return df.astype(object).where(df.notna(), None)


def product_lists(folder, mediatype, make_entries):
    """Per product: entries of linked stored snippets of one type, by (contentguid, pos)."""
    store = read(folder, "content_store")
    links = read(folder, "content_links")
    by_id = {r.contentguid: r for r in store.itertuples() if r.mediatypeid == mediatype}
    rows = []
    for link in links.itertuples():
        snippet = by_id.get(link.contentguid)
        if snippet is None:
            continue
        for pos, entry in enumerate(make_entries(snippet.content) or []):
            rows.append((link.prodid, link.contentguid, pos, entry))
    rows.sort(key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    out = {}
    for prodid, _, _, entry in rows:
        out.setdefault(prodid, []).append(entry)
    return out


def feature_items(content):
    names = dom_lines(content, NAMES)
    texts = dom_lines(content, ITEMS)
    if names is None:
        return None
    return [{"name": n, "lines": t} for n, t in zip_longest(names, texts)]


class JsonObject(list):
    """A parsed JSON object: its (name, value) pairs in order, repeated names kept."""


def _reject_constant(name):
    raise ValueError(name)


def members(text):
    """Ordered (name, value) pairs of a JSON object text, or None if not an object."""
    if text is None:
        return None
    try:
        value = json.loads(text, object_pairs_hook=JsonObject, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, JsonObject) else None


def plain(value):
    """A parsed JSON value as comparable Python data (objects as lists of pairs)."""
    if isinstance(value, JsonObject):
        return [[k, plain(v)] for k, v in value]
    if isinstance(value, list):
        return [plain(v) for v in value]
    return value


def parse_pairs(text):
    return plain(json.loads(text, object_pairs_hook=JsonObject))
