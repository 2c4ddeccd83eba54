"""Benchmark passages in training documents, found by greedy string tiling.

A tile is a run of words that a document and a benchmark item share; tiles never overlap, and
the longest is always taken first. The share of an item's words under tiles tells how much of
it leaked, in whatever order its parts appear.

Runs of ``shortest`` words, hashed by a rolling Karp-Rabin hash, are the seeds: a document's
seeds are looked up among those of the benchmark, and neighbouring seeds on one diagonal are a
common run. An item with fewer words is looked up whole, where it fills lines of a document: amid
other words so short a phrase is no sign of a leak. Benchmark items travel to the documents in blocks of bounded size, so documents
are neither shuffled nor compared with items that share no seed. In scripts without spaces every
character is a word.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetsmith.llm.words import WordHasher, Words, portions, windows

BLOCK_BYTES = 8 << 20


def tiles(in_text: np.ndarray, in_item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from seeds: ``(start in text, start in item, length)``, longest first.

    The arrays hold the positions of all seeds that text and item share. Of equally long
    runs the one that starts first in the text, then in the item, is taken first.
    """
    order = np.lexsort((in_text, in_text - in_item))
    in_text, in_item = in_text[order], in_item[order]
    breaks = np.flatnonzero((np.diff(in_text - in_item) != 0) | (np.diff(in_text) != 1)) + 1
    firsts = np.concatenate([[0], breaks])
    lengths = np.diff(np.concatenate([firsts, [len(in_text)]])) + shortest - 1
    runs = [(-n, i, j) for n, i, j in zip(lengths.tolist(), in_text[firsts].tolist(), in_item[firsts].tolist())]
    heapq.heapify(runs)
    low = int(in_text.min())
    text_taken = np.zeros(int(in_text.max()) - low + shortest, dtype=bool)
    item_taken = np.zeros(int(in_item.max()) + shortest, dtype=bool)
    found = []
    while runs:
        n, i, j = heapq.heappop(runs)
        taken = text_taken[i - low : i - low - n] | item_taken[j : j - n]
        if not taken.any():
            text_taken[i - low : i - low - n] = item_taken[j : j - n] = True
            found.append((i, j, -n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]])))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):  # what is still free of this run
            if b - a >= shortest:
                heapq.heappush(runs, (a - b, i + a, j + a))
    return found


class _Block:
    """Benchmark items with the seeds to look for, sent to the executors."""

    def __init__(self, ids: pa.Array, texts: pa.Array, shortest: int):
        words = WordHasher(characters=True)(texts)
        seeds = windows(words, shortest)
        order = np.argsort(seeds.hashes, kind="stable")
        self.ids, self.sizes, self.shortest = ids, words.counts, shortest
        self.seeds = seeds.hashes[order]
        self.item = np.repeat(np.arange(len(ids)), seeds.counts)[order]
        self.position = (np.arange(len(order)) - np.repeat(seeds.starts[:-1], seeds.counts))[order]
        self.maybe: np.ndarray | None = None  # made by each task, which is cheaper than sending it
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # by number of words: sorted hashes, items
        for width in range(1, shortest):
            items = np.flatnonzero(words.counts == width)
            if len(items):
                runs = windows(words, width)
                hashes = runs.hashes[runs.starts[items]]
                order = np.argsort(hashes, kind="stable")
                self.short[width] = hashes[order], items[order]

    def leaks(self, column: pa.Array, hasher: WordHasher, coverage: float) -> Iterator[tuple[int, int, int, list]]:
        """``(row, item, words covered, tiles)`` of every leak among a batch of texts."""
        if not self.short:
            yield from self._tiled(hasher(column), coverage)
            return
        split = pc.split_pattern(column.fill_null(""), "\n")
        lines = hasher(split.flatten())
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        texts = Words(lines.hashes, np.diff(lines.starts[ends], prepend=0))
        yield from self._tiled(texts, coverage)
        yield from self._whole(texts, lines.starts)

    def _whole(self, texts: Words, edges: np.ndarray) -> Iterator[tuple[int, int, int, list]]:
        """Items too short for a seed that fill lines of a text; ``edges`` are the words where lines begin."""
        edge = np.zeros(len(texts.hashes) + 1, dtype=bool)
        edge[edges] = True
        for width, (hashes, items) in self.short.items():
            runs = windows(texts, width)
            row = np.repeat(np.arange(len(texts.counts)), runs.counts)
            position = np.arange(len(row)) - runs.starts[row]
            first = texts.starts[row] + position
            at = np.flatnonzero(edge[first] & edge[first + width])
            low, high = (np.searchsorted(hashes, runs.hashes[at], side) for side in ("left", "right"))
            seen = set()
            for k in np.flatnonzero(high > low).tolist():
                found = int(row[at[k]]), int(low[k])
                if found not in seen:  # the first place in the text counts
                    seen.add(found)
                    for item in items[low[k] : high[k]].tolist():
                        yield found[0], item, width, [(int(position[at[k]]), 0, width)]

    def _tiled(self, texts: Words, coverage: float) -> Iterator[tuple[int, int, int, list]]:
        """Items that share seeds with a text."""
        if self.maybe is None:
            self.maybe = np.zeros(1 << 22, dtype=bool)
            self.maybe[self.seeds & np.uint64((1 << 22) - 1)] = True
        seeds = windows(texts, self.shortest)
        at = np.flatnonzero(self.maybe[seeds.hashes & np.uint64((1 << 22) - 1)])
        low, high = (np.searchsorted(self.seeds, seeds.hashes[at], side) for side in ("left", "right"))
        row = np.searchsorted(seeds.starts, at, side="right") - 1
        position = at - seeds.starts[row]
        hits = high - low
        found = np.repeat(low, hits) + np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
        row, position, item = np.repeat(row, hits), np.repeat(position, hits), self.item[found]
        order = np.lexsort((item, row))
        row, position, item, in_item = row[order], position[order], item[order], self.position[found][order]
        cuts = np.flatnonzero((np.diff(row) != 0) | (np.diff(item) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(row)]):
            if a < b and (b - a) * self.shortest >= coverage * self.sizes[item[a]]:
                found_tiles = tiles(position[a:b], in_item[a:b], self.shortest)
                covered = sum(n for *_, n in found_tiles)
                if covered >= coverage * self.sizes[item[a]]:
                    yield int(row[a]), int(item[a]), covered, found_tiles


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, shortest: int) -> Iterator:
    """Blocks of about BLOCK_BYTES of benchmark text, small enough to send to every executor."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    n = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).toArrow().combine_chunks()
        if len(rows):
            yield _Block(pa.concat_arrays(rows["item"].chunks), pa.concat_arrays(rows["text"].chunks), shortest)


def leaked_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", shortest: int = 5, coverage: float = 0.5,
) -> DataFrame:
    """Every document and benchmark item with at least ``coverage`` of the item's words tiled.

    Returns ``doc_id, item_id, item_words, covered_words, tiles``; tiles give the word
    positions in document and item, and their length. Letter case of A-Z and the kind of
    white space don't matter. Null and empty texts share nothing; an item of fewer than
    ``shortest`` words is reported if it is the whole text or fills whole lines of it; repeated
    rows are reported each. Whole texts are searched, however long, and other columns are not read.
    """
    id_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    schema = (f"doc_id {id_type.simpleString()}, item_id {item_type.simpleString()}, item_words bigint, covered_words bigint, "
              "tiles array<struct<doc_start: bigint, item_start: bigint, length: bigint>>")

    def search(items: _Block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher(characters=True)
            tile = pa.list_(pa.struct([("doc_start", pa.int64()), ("item_start", pa.int64()), ("length", pa.int64())]))
            for part in (part for batch in batches for _, part in portions(batch, 1)):
                leaks = list(items.leaks(part.column(1), hasher, coverage))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array([r for r, *_ in leaks], pa.int64())),
                    items.ids.take(pa.array([i for _, i, *_ in leaks], pa.int64())),
                    pa.array([int(items.sizes[i]) for _, i, *_ in leaks], pa.int64()),
                    pa.array([n for *_, n, _ in leaks], pa.int64()),
                    pa.array([[dict(zip(("doc_start", "item_start", "length"), t)) for t in found] for *_, found in leaks], tile),
                ], ["doc_id", "item_id", "item_words", "covered_words", "tiles"])
        return run

    out = docs.sparkSession.createDataFrame([], schema)
    texts = docs.select(id_col, text_col)
    for block in _blocks(benchmark, item_col, item_text_col, shortest):
        out = out.union(texts.mapInArrow(search(block), schema))
    return out


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", shortest: int = 5, coverage: float = 0.5,
) -> DataFrame:
    """``docs`` without the documents that :func:`leaked_passages` would report.

    All columns stay as they are, whatever their names.
    """
    column = docs.columns.index(text_col)

    def clean(items: _Block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher(characters=True)
            for batch in batches:
                keep = np.ones(len(batch), dtype=bool)
                for first, part in portions(batch, column):
                    keep[[first + r for r, *_ in items.leaks(part.column(column), hasher, coverage)]] = False
                yield batch.filter(pa.array(keep))
        return run

    for block in _blocks(benchmark, item_col, item_text_col, shortest):
        docs = docs.mapInArrow(clean(block), docs.schema)
    return docs
