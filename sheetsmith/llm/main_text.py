"""Main text of web pages, by a recurrent network that labels every block of text.

A page becomes the sequence of its text blocks. Each block is described by its tag path (the
elements around it with their classes), its hashed words and a few measures. A bidirectional
LSTM in numpy reads the sequence both ways, so each block is judged in the context of the whole
page. The network is small; it is trained on the driver on labelled layouts and sent to the executors.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetsmith.llm.page_layouts import labelled_page
from sheetsmith.llm.words import WordHasher

PATH, WORDS, MEASURES, HIDDEN = 256, 16, 6, 16
_INPUT = PATH + WORDS + MEASURES

# Elements that don't end a block, and those without an end tag.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A new element of these kinds closes an open one of the same group.
_CLOSES = {"p": "p", "li": "li", "td": "td", "th": "td", "tr": "tr", "dt": "dd", "dd": "dd", "option": "option"}
# Comments, drawings that end in their own tag (a slash in an unquoted value doesn't end one), elements
# whose content is no text, tags (with their names and attributes), declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:\s|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)|[^\s=/>]|/(?!>))*+/>"
    r"|<(script|style|noscript|template|title|svg|textarea|select|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """The text blocks of a page in order, each with its tag path.

    The path of a block whose text is mostly links ends in ``a``.
    References are decoded and white space is one space. Elements left open end with the
    element around them.
    """
    found: list[tuple[tuple[str, ...], str]] = []
    path: list[tuple[str, str]] = []
    text: list[str] = []
    at, linked, in_link = 0, 0, False

    def close() -> None:
        nonlocal linked
        whole = "".join(text)
        joined = " ".join(unescape(whole).split())
        if joined:
            found.append((tuple(names for _, names in path) + (("a",) if 2 * linked > len(whole) else ()), joined))
        text.clear()
        linked = 0

    for match in _MARKUP.finditer(html):
        text.append(html[at : match.start()])
        linked += in_link * len(text[-1])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not match[2]
        if tag in _INLINE:
            continue
        close()
        if tag in _VOID or match[4].endswith("/"):
            continue
        if match[2]:
            place = next((k for k in range(len(path) - 1, -1, -1) if path[k][0] == tag), None)
            if place is not None:
                del path[place:]
            continue
        group = _CLOSES.get(tag)
        if group and path and _CLOSES.get(path[-1][0]) == group:
            path.pop()
        named = " ".join("".join(names) for names in _NAMES.findall(match[4])).lower()
        path.append((tag, f"{tag} {named}" if named else tag))
    text.append(html[at:])
    close()
    return found


def _path_names(path: tuple[str, ...]) -> list[str]:
    """The elements and the parts of their names along a tag path."""
    return [name for part in path for name in re.split(r"[^a-z0-9]+", part) if name not in ("html", "body", "")]


class _Features:
    """Input vectors of blocks; tag paths, of which there are few, are remembered.

    Names in a path that are not ``known`` all count as one and the same.
    """

    def __init__(self, known: frozenset[str]) -> None:
        self.known = known
        self.paths: dict[tuple[str, ...], np.ndarray] = {}
        self.hash_words = WordHasher()

    def _path(self, path: tuple[str, ...]) -> np.ndarray:
        out = np.zeros(PATH, dtype=np.float32)
        for name in _path_names(path):
            h = crc32(name.encode() if name in self.known else b"")
            out[h % PATH] += 1
            out[(h >> 16) % PATH] += 1
        return np.minimum(out, 2)

    def __call__(self, found: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
        out = np.zeros((len(found), _INPUT), dtype=np.float32)
        if len(self.paths) > 50_000:
            self.paths.clear()
        for path in {path for path, _ in found} - self.paths.keys():
            self.paths[path] = self._path(path)
        if found:
            out[:, :PATH] = np.stack([self.paths[path] for path, _ in found])
        words = self.hash_words(pa.array([text for _, text in found], pa.string()))
        owner = np.repeat(np.arange(len(found)), words.counts)
        spread = np.bincount(owner * WORDS + (words.hashes % np.uint64(WORDS)).astype(np.int64), minlength=len(found) * WORDS)
        out[:, PATH : PATH + WORDS] = spread.reshape(-1, WORDS) / np.maximum(words.counts, 1)[:, None]
        sizes = np.array([len(text) for _, text in found], dtype=np.float32)
        last = [text[-1] for _, text in found]
        out[:, -MEASURES:] = np.stack([
            np.log1p(words.counts) / 4, np.log1p(sizes) / 6, words.counts < 4, np.array([c in ".!?" for c in last], dtype=bool),
            np.array([len(path) for path, _ in found]) / 8, np.ones(len(found))], axis=1) if found else 0
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output for each block: is it main text?

    ``known`` are the names in tag paths that it tells apart.
    """

    def __init__(self, known: frozenset[str], seed: int = 7):
        self.known = known
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"out": scale(2 * HIDDEN + _INPUT, 1), "bias": np.zeros(1, np.float32)}
        for way in ("on", "back"):
            gates = np.zeros(4 * HIDDEN, np.float32)
            gates[HIDDEN : 2 * HIDDEN] = 1  # remember at first
            self.weights |= {f"{way}_x": scale(_INPUT, 4 * HIDDEN), f"{way}_h": scale(HIDDEN, 4 * HIDDEN), f"{way}_b": gates}

    def _read(self, way: str, x: np.ndarray, there: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one direction; ``x`` is time by page by input, ``there`` masks padding."""
        w, steps, pages = self.weights, *x.shape[:2]
        h = c = np.zeros((pages, HIDDEN), np.float32)
        states = np.zeros((steps, pages, HIDDEN), np.float32)
        gates = x @ w[f"{way}_x"] + w[f"{way}_b"]
        for t in range(steps) if way == "on" else range(steps - 1, -1, -1):
            z = gates[t] + h @ w[f"{way}_h"]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            m, before, hidden = there[t][:, None], c, h
            c = np.where(m, f * c + i * g, c)
            squashed = np.tanh(c)
            h = np.where(m, o * squashed, h)
            states[t] = h
            if keep is not None:
                keep.append((t, i, f, o, g, before, hidden, squashed, m))
        return states

    def scores(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        """The probability of main text for each step of each page."""
        joined = np.concatenate([self._read("on", x, there, None), self._read("back", x, there, None), x], axis=2)
        return _sigmoid(joined @ self.weights["out"] + self.weights["bias"])[..., 0]

    def gradients(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, by backpropagation through time."""
        kept = {"on": [], "back": []}
        joined = np.concatenate([self._read(way, x, there, kept[way]) for way in kept] + [x], axis=2)
        error = ((_sigmoid(joined @ self.weights["out"] + self.weights["bias"])[..., 0] - labels) * there / there.sum())[..., None]
        slopes = {"out": np.tensordot(joined, error, ((0, 1), (0, 1))), "bias": error.sum((0, 1))}
        into = error @ self.weights["out"].T
        for k, way in enumerate(kept):
            wh = self.weights[f"{way}_h"]
            dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            dwh, dh, dc = np.zeros_like(wh), 0.0, 0.0
            for t, i, f, o, g, before, hidden, squashed, m in reversed(kept[way]):
                dh = dh + into[t][:, k * HIDDEN : (k + 1) * HIDDEN]
                inner = dc + dh * o * (1 - squashed**2)
                dz = np.concatenate([inner * g * i * (1 - i), inner * before * f * (1 - f), dh * squashed * o * (1 - o), inner * i * (1 - g**2)], axis=1) * m
                dz_all[t] = dz
                dwh += hidden.T @ dz
                dh, dc = np.where(m, dz @ wh.T, dh), np.where(m, inner * f, dc)
            slopes |= {f"{way}_x": np.tensordot(x, dz_all, ((0, 1), (0, 1))), f"{way}_h": dwh, f"{way}_b": dz_all.sum((0, 1))}
        return slopes


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, there = np.zeros((steps, len(pages), _INPUT), np.float32), np.zeros((steps, len(pages)), bool)
    for k, page in enumerate(pages):
        x[: len(page), k], there[: len(page), k] = page, True
    return x, there


def train_labeller(pages: DataFrame, html_col: str = "html", sample: int = 200, vocabulary: int = 20_000, layouts: int = 1500, rounds: int = 10, seed: int = 7) -> BlockLabeller:
    """Train on ``layouts`` labelled pages with ``vocabulary`` words, or fewer, of ``sample`` pages.

    The words are chosen by their hash.
    """
    rows = pages.where(F.length(html_col) > 0).select(F.col(html_col).alias("html")).limit(sample).collect()
    words = {word for row in rows for _, text in blocks(row.html) for word in text.split()}
    words = sorted(words, key=lambda word: (crc32(word.encode("utf-8", "replace")), word))[:vocabulary] or ["text"]
    return fit_labeller(words, layouts, rounds, seed)


def fit_labeller(words: list[str], layouts: int, rounds: int, seed: int) -> BlockLabeller:
    """A network trained on ``layouts`` made-up pages of ``words``, in ``rounds`` passes over them."""
    rng = random.Random(seed)
    pages: list[tuple[list[tuple[tuple[str, ...], str]], np.ndarray]] = []
    for _ in range(layouts):
        parts = labelled_page(words, rng)
        # Marks tell which blocks hold main text.
        marked = blocks("".join(re.sub(r">([^<>]+)", ">\x01\\1", ">" + html)[1:] if main else html for html, main in parts))
        labels = np.array(["\x01" in text for _, text in marked], dtype=np.float32)
        pages.append(([(path, text.replace("\x01", "") or "-") for path, text in marked], labels))
    # Made-up names are rare each; a name says something only if many pages have it.
    uses = Counter(name for found, _ in pages for name in {name for path, _ in found for name in _path_names(path)})
    known = frozenset(name for name, n in uses.items() if 100 * n >= layouts)
    features = _Features(known)
    made = [(features(found), labels) for found, labels in pages]
    made.sort(key=lambda page: len(page[1]))
    net, step = BlockLabeller(known, seed), 0
    first, second = ({k: np.zeros_like(w) for k, w in net.weights.items()} for _ in range(2))
    batches = [made[k : k + 50] for k in range(0, len(made), 50)]
    for _ in range(rounds):
        for batch in rng.sample(batches, len(batches)):
            x, there = _padded([page for page, _ in batch])
            labels = np.zeros(there.shape, np.float32)
            for k, (_, own) in enumerate(batch):
                labels[: len(own), k] = own
            rate = 0.01 * (1 - step / (rounds * len(batches)))
            step += 1
            for k, slope in net.gradients(x, there, labels).items():  # Adam
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                net.weights[k] = net.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return net


def main_text(html: str | Column, labeller: BlockLabeller) -> Column:
    """The blocks of a page that are main text, in page order, joined by one space.

    A null or empty page has the text ``''``. Whole pages are read, however long.
    """
    @F.arrow_udf("string")
    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        net, features = labeller, _Features(labeller.known)
        for column in columns:
            texts = [""] * len(column)
            for low in range(0, len(column), 500):
                pages = [(k, blocks(column[k].as_py() or "")) for k in range(low, min(low + 500, len(column)))]
                pages = sorted((page for page in pages if page[1]), key=lambda page: len(page[1]))
                while pages:  # pages of like length together, about 20,000 steps at once
                    size = max(1, min(len(pages), 20_000 // len(pages[min(len(pages), 64) - 1][1])))
                    some, pages = pages[: min(size, 64)], pages[min(size, 64) :]
                    vectors = features([block for _, found in some for block in found])
                    ends = np.cumsum([len(found) for _, found in some])
                    x, there = _padded(np.split(vectors, ends[:-1]))
                    keep = net.scores(x, there) >= 0.5
                    for k, (row, found) in enumerate(some):
                        texts[row] = " ".join(text for main, (_, text) in zip(keep[:, k].tolist(), found) if main)
            yield pa.array(texts, pa.string())

    return extract(html)
