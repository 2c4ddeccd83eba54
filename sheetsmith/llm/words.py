"""Hashed words of whole texts, computed on the byte arrays of Arrow columns.

A word is a run of characters other than space and the ASCII controls 9 to 13; A-Z count as
a-z. Hashes are 64 bits wide and depend on the word alone. All loops run over documents or
blocks of bytes, never over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15  # odd, so powers of it have an inverse modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of a batch of texts in order: their hashes, and how many each text has."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def portions(batch: pa.RecordBatch, column: int, size: int = 1 << 20) -> Iterator[tuple[int, pa.RecordBatch]]:
    """A batch in slices of about ``size`` bytes of text, one row at least, with their first rows.

    What is computed for each word takes many times the room of the text, so it is done for one
    slice after the other.
    """
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < len(batch):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, batch.slice(row, to - row)
        row = to


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of the characters of scripts that put no spaces between words.

    These are Thai, Lao, Burmese, Khmer, Chinese and Japanese, with their punctuation.
    """
    at = np.flatnonzero(data >= 0xE0)
    pair = data[at].astype(np.int32) << 8 | data[np.minimum(at + 1, len(data) - 1)]
    known = np.zeros(len(at), dtype=bool)
    for low, high in ((0xE0B8, 0xE0BB), (0xE180, 0xE181), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xEFBC, 0xEFBE), (0xF0A0, 0xF0BF)):
        known |= (pair >= low) & (pair <= high)
    return at[known], at[known] + np.where(pair[known] >= 0xF000, 3, 2)


class WordHasher:
    """Turns string columns into hashed words; keeps its tables of powers between batches.

    With ``characters``, each character of a script without spaces is a word.
    """

    def __init__(self, characters: bool = False) -> None:
        self.characters = characters
        self._up = _powers(_BASE)
        self._down = _powers(pow(_BASE, -1, 1 << 64))

    def __call__(self, column: pa.Array) -> Words:
        data, offsets = text_bytes(column)
        if not len(data):
            return Words(np.zeros(0, np.uint64), np.zeros(len(column), np.int64))
        space = (data == 32) | ((data - np.uint8(9)) < 5)
        cut = np.zeros(len(data) + 1, dtype=bool)  # a text or the buffer begins or ends here
        cut[offsets] = True
        after = cut[:-1].copy()
        after[1:] |= space[:-1]
        before = cut[1:].copy()
        before[:-1] |= space[1:]
        if self.characters:
            first, last = _unspaced(data)
            after[first] = before[last] = True
            after[last[last + 1 < len(data)] + 1] = before[first[first > 0] - 1] = True
        starts = np.flatnonzero(~space & after)
        ends = np.flatnonzero(~space & before) + 1
        return Words(self._hash(data, starts, ends), np.diff(np.searchsorted(starts, offsets)))

    def _hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), dtype=np.uint64)
        at = 0
        while at < len(starts):
            low = starts[at]
            to = max(at + 1, int(np.searchsorted(ends, low + _BLOCK, side="right")))
            part = data[low : ends[to - 1]]
            part = part + ((part - np.uint8(65)) < 26) * np.uint8(32)
            if len(part) > _BLOCK:  # one word longer than a block
                out[at] = int.from_bytes(blake2b(part.tobytes(), digest_size=8).digest(), "little")
            else:
                sums = np.zeros(len(part) + 1, dtype=np.uint64)
                np.cumsum((part.astype(np.uint64) + np.uint64(1)) * self._up[: len(part)], out=sums[1:])
                first = starts[at:to] - low
                out[at:to] = (sums[ends[at:to] - low] - sums[first]) * self._down[first]
            at = to
        return mix(out)


def windows(words: Words, width: int, whole_if_shorter: bool = False) -> Words:
    """The hashed runs of ``width`` consecutive words of each text.

    A text with fewer words has none, or with ``whole_if_shorter`` one for all its words.
    """
    n, starts = len(words.hashes), words.starts
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    runs = np.zeros(n, dtype=np.uint64)
    for j in range(width):
        runs = runs * _STEP + padded[j : j + n]
    keep = np.ones(n + 1, dtype=bool)
    filled = words.counts > 0
    for j in range(1, width):  # runs that would reach into the next text
        keep[np.maximum(starts[1:] - j, starts[:-1])[filled]] = False
    counts = np.maximum(words.counts - (width - 1), 0)
    if whole_if_shorter:
        short = np.flatnonzero((words.counts > 0) & (words.counts < width))
        first = starts[short]
        whole = words.counts[short].astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
        for j in range(width - 1):
            more = j < words.counts[short]
            whole = np.where(more, whole * _STEP + padded[first + j], whole)
        runs[first] = whole
        keep[first] = True
        counts[short] = 1
    return Words(mix(runs[keep[:n]]), counts)


def distinct(runs: Words) -> Words:
    """Each text's hashes sorted and without repeats."""
    hashes, starts = runs.hashes.copy(), runs.starts
    for low, high in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if high - low > 1:
            hashes[low:high].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[starts[:-1][runs.counts > 0]] = True
    total = np.concatenate([[0], np.cumsum(new)])
    return Words(hashes[new], total[starts[1:]] - total[starts[:-1]])
