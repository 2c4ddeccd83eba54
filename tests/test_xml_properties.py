"""Generated snippets: the event-based line extractor agrees with a DOM walk."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from sheetsmith.functions.xmltext import file_status, path_steps, text_runs
from tests import brute

PATHS = ["/body/text()", "/body/ul/li/text()", "/body/ul/li/strong/text()"]

# Character data pieces: plain words (with spaces, accents, white space only), escaped
# entities, character references and CDATA sections holding markup characters.
plain = st.text(alphabet=st.sampled_from(list("ab cdé ™\t\n")), min_size=1, max_size=6)
entity = st.sampled_from(["&amp;", "&lt;", "&gt;", "&quot;", "&apos;", "&#233;", "&#x2122;"])
cdata = st.text(alphabet=st.sampled_from(list("x<>&] ")), max_size=5).filter(
    lambda s: "]]>" not in s
).map(lambda s: f"<![CDATA[{s}]]>")
comment = st.sampled_from(["<!--c-->", "<?pi x?>"])
text = st.lists(st.one_of(plain, entity, cdata), max_size=3).map("".join)


def element(name, children):
    return children.map(lambda parts: f"<{name}>{''.join(parts)}</{name}>")


strong = element("strong", st.lists(text, max_size=2))
li = element("li", st.lists(st.one_of(text, strong, comment), max_size=4))
ul = element("ul", st.lists(st.one_of(li, text), max_size=3))
body_children = st.lists(st.one_of(text, ul, st.just("<br/>"), comment), max_size=4)
root_name = st.sampled_from(["body", "body", "html"])
snippet = st.tuples(root_name, body_children).map(lambda t: f"<{t[0]}>{''.join(t[1])}</{t[0]}>")


@settings(max_examples=300, deadline=None)
@given(snippet)
def test_lines_agree_with_dom(xml):
    got = text_runs(xml, [path_steps(p) for p in PATHS])
    want = [brute.dom_lines(xml, path_steps(p)) for p in PATHS]
    assert got == want
    assert file_status(xml.encode("utf-8")) == "ok"


@settings(max_examples=200, deadline=None)
@given(snippet, st.sampled_from(["<x>", "&", "</body>", "<body/>", "<!--", "\udcff"]))
def test_broken_snippets_give_no_lines(xml, junk):
    broken = xml + junk
    if junk == "\udcff":
        data = xml.encode("utf-8") + b"\xff"
        assert file_status(data) == "encoding"
        return
    assert text_runs(broken, [("body",)]) is None
    assert file_status(broken.encode("utf-8")) == "malformed"
