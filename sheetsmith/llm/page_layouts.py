"""Page layouts with labelled blocks, from which the main-text extractor learns.

Pages are put together from parts that web pages usually have. Half of them carry the element and
class names that authors usually give them. The others, and most main texts, have made-up names or
none, so that words, links, lengths and the rest of the page must tell what a block is. The words
come from a sample of the crawl itself.
"""

from __future__ import annotations

import random
import string

# Elements around the main text, and around everything else, as (tag, classes).
MAIN = [("article", ""), ("main", ""), ("article", "post"), ("div", "content"), ("div", "article-body"), ("div", "entry-content"),
        ("section", "story"), ("div", "post-content"), ("div", "main"), ("div", "text"), ("div", "page")]
MENUS = [("nav", ""), ("ul", "menu"), ("div", "navbar"), ("nav", "breadcrumb"), ("div", "nav"), ("div", "topbar")]
OTHERS = {
    "header": [("header", ""), ("div", "header"), ("div", "site-header"), ("header", "masthead"), ("div", "banner")],
    "footer": [("footer", ""), ("div", "footer"), ("footer", "site-footer"), ("div", "copyright"), ("div", "bottom")],
    "sidebar": [("aside", ""), ("div", "sidebar"), ("aside", "related"), ("div", "side"), ("section", "related-posts")],
    "notice": [("div", "cookie-notice"), ("div", "notice"), ("div", "cookie"), ("div", "alert"), ("div", "newsletter"), ("div", "popup"), ("div", "consent")],
    "advert": [("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "sponsored"), ("aside", "promo"), ("section", "advertisement")],
    "form": [("form", ""), ("form", "search"), ("div", "login"), ("form", "subscribe"), ("div", "form")],
    "comments": [("div", "comments"), ("section", "comments"), ("div", "comment"), ("ol", "comment-list"), ("section", "responses"), ("div", "discussion")],
}

# Elements that say themselves what they hold, whatever their class.
TELLING = ("nav", "ul", "header", "footer", "aside", "form")

# Names that page builders give to parts of any kind.
ANY_PART = ["widget", "side", "bottom", "top", "text", "post", "page", "main", "content", "block", "section", "box"]


def made_up_names(rng: random.Random) -> str:
    """Classes that say nothing about the content, as frameworks and build tools make them."""
    def word() -> str:
        letters = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) if rng.random() < 0.8 else rng.choice(ANY_PART)
        return letters + rng.choice(["", "", f"-{rng.randint(1, 12)}", f"-{rng.getrandbits(20):x}", "-" + "".join(rng.choices(string.ascii_lowercase, k=5))])

    return " ".join(word() for _ in range(rng.choice([0, 1, 1, 1, 2, 3])))


def labelled_page(words: list[str], rng: random.Random) -> list[tuple[str, bool]]:
    """A page as pieces of markup in order, each with whether its text is main text."""

    def prose(low: int, high: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(low, high)))

    def inside(around: tuple[str, str], parts: list[tuple[str, bool]]) -> list[tuple[str, bool]]:
        tag, names = around
        if tag in TELLING and rng.random() < 0.5:
            names = made_up_names(rng)
        named = f' {rng.choice(["class", "class", "id"])}="{names}"' if names else ""
        return [(f"<{tag}{named}>", False), *parts, (f"</{tag}>", False)]

    def menu() -> list[tuple[str, bool]]:
        links = [(f'<li><a href="/{k}">{prose(1, 3)}</a></li>', False) for k in range(rng.randint(3, 7))]
        return inside(rng.choice(MENUS), [("<ul>", False), *links, ("</ul>", False)])

    def other(kind: str) -> list[tuple[str, bool]]:
        if kind == "form":
            parts = [(f"<label>{prose(1, 4)}</label><input><button>{prose(1, 2)}</button>", False)]
        elif kind == "header":
            parts = [(f"<{rng.choice(['h1', 'div', 'p'])}>{prose(1, 5)}", False)]
        else:
            tag = rng.choice(["p", "p", "div", "span", "li", "h3"])
            parts = [(f"<{tag}>{prose(2, 40)}</{tag}>" if rng.random() < 0.6 else prose(2, 25), False) for _ in range(rng.randint(1, 4))]
        return inside(rng.choice(OTHERS[kind]), parts)

    body = [(f"<h1>{prose(2, 10)}</h1>", True)] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 10)):
        tag = rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "div"])
        text = prose(1, rng.choice([5, 80, 80]))
        body.append((f"<{tag}>{'<b>' if rng.random() < 0.1 else ''}{text}</{tag}>" if rng.random() < 0.9 else f"{text}<br>", True))
    for kind in rng.sample(["advert", "notice", "comments", "sidebar"], rng.choice([0, 0, 1, 2])):
        at = len(body) if kind == "comments" else rng.randint(1, len(body))
        body[at:at] = other(kind)
    before = [part for kind in ("header", "notice", "advert", "form", "sidebar") if rng.random() < 0.3 for part in other(kind)]
    after = [part for kind in ("comments", "sidebar", "advert", "form", "notice") if rng.random() < 0.3 for part in other(kind)]
    main = rng.choice(MAIN) if rng.random() < 0.3 else (rng.choice(["div"] * 5 + ["section", "main", "article", "td"]), made_up_names(rng))
    body = inside(main, body)
    for _ in range(rng.choice([0, 0, 1, 2])):
        body = inside(("div", made_up_names(rng)), body)
    wrap = rng.random() < 0.3
    return [("<html><body>", False), *([(f'<div class="{made_up_names(rng)}">', False)] if wrap else []), *(menu() if rng.random() < 0.8 else []), *before,
            *body, *after, *(other("footer") if rng.random() < 0.9 else []), *([("</div>", False)] if wrap else [])]
