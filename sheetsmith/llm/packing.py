"""Packing tokenized documents by power-of-two decomposition.

Each document is cut into pieces whose lengths are powers of two: as many of the longest
length as fit, then one for each binary digit of the rest. A piece is a sequence of its own,
so no sequence crosses documents and none needs padding; training draws batches from one
length bucket at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sheetsmith.llm.words import text_bytes

_PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
# Letters that turn into a letter and a mark when composed or put in lower case.
_MARKED = ("[\u0130\u0958-\u095f\u09dc\u09dd\u09df\u0a33\u0a36\u0a59-\u0a5b\u0a5e\u0b5c\u0b5d"
           "\u0f43\u0f4d\u0f52\u0f57\u0f5c\u0f69\ufb1d-\ufb4e]")
_WORD_END = "</w>"
_SLICE = 1 << 22
_REMEMBERED = 1_000_000


def _gather(ids: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The ids of the entries ``order`` of a table that holds entries of given lengths in a row."""
    sizes = lengths[order]
    ends = np.cumsum(sizes)
    starts = np.cumsum(lengths) - lengths
    return ids[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts[order] - ends + sizes, sizes)]


def _strings(data: np.ndarray, lengths: np.ndarray) -> pa.LargeStringArray:
    """Strings of given lengths that lie in a row in ``data``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def _split(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The words of texts, parted by ASCII white space, and the index of each text's first word, with the number of words at the end."""
    space = (data == 32) | ((data - np.uint8(9)) < 5)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    cut[1:] |= space
    starts = np.flatnonzero(~space & cut[:-1])
    cut[:-1] |= space
    ends = np.flatnonzero(~space & cut[1:]) + 1
    return _strings(data[~space], ends - starts), np.searchsorted(starts, offsets)


def _parts(words: pa.LargeStringArray) -> tuple[pa.LargeStringArray, pa.LargeStringArray]:
    """Each word in two parts that the tokenizer separates as well: letters, and punctuation behind them.

    Any other word is whole in the first part. Letters A-Z turn into a-z, as in the tokenizer.
    """
    stems = pc.ascii_rtrim(words, characters=_PUNCTUATION)
    letters = pc.and_not(pc.utf8_is_alpha(stems), pc.match_substring_regex(stems, _MARKED))
    first = pc.if_else(letters, pc.ascii_lower(stems), words)
    data, offsets = text_bytes(words)
    sizes, kept = np.diff(offsets), pc.binary_length(first).to_numpy()
    behind = np.arange(len(data)) >= np.repeat(offsets[:-1] + kept, sizes)
    return first, _strings(data[behind], sizes - kept)


class WordTokenizer:
    """Token ids of texts under a tokenizer that never joins words across white space.

    Words are split, and repeats of them found, for many texts at once. Each distinct part of a
    word is tokenized once and its ids are remembered. Unknown parts go to the tokenizer many at
    a time; where each ends shows in its last token, which carries the vocabulary's mark for a
    word's end.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {"": 0}
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has; texts are UTF-8 bytes between offsets."""
        if len(self.places) > _REMEMBERED:
            self._forget()
        words, bounds = _split(data, offsets)
        words = words.dictionary_encode()
        distinct = words.dictionary
        try:
            distinct.validate(full=True)
        except pa.ArrowInvalid:  # bytes that are not UTF-8
            distinct = pa.array([word.decode("utf-8", "replace") for word in distinct.cast(pa.large_binary()).to_pylist()], pa.large_string())
        parts = pa.concat_arrays(_parts(distinct)).dictionary_encode()
        pairs = self._find(parts.dictionary.to_numpy(zero_copy_only=False).tolist())[parts.indices.to_numpy()].reshape(2, -1).T
        ids, lengths = _gather(self.ids, self.lengths, pairs.reshape(-1)), self.lengths[pairs].sum(axis=1)
        order = words.indices.to_numpy()
        counts = np.concatenate([[0], np.cumsum(lengths[order])])
        return _gather(ids, lengths, order), np.diff(counts[bounds])

    def _find(self, parts: list[str]) -> np.ndarray:
        """Where the ids of each part are remembered."""
        order = np.fromiter(map(self.places.get, parts, repeat(-1)), np.int64, len(parts))
        missing = np.flatnonzero(order < 0)
        single, other = [], []
        for k in missing.tolist():
            part = parts[k]
            letters = part.isalpha() and (part.isascii() or not re.search(_MARKED, part))
            (single if letters or not part.strip(_PUNCTUATION) else other).append(part)
        learnt = [self._together(single[low : low + 500]) for low in range(0, len(single), 500)] + [self._one_by_one(other)]
        self.places.update(zip(single + other, range(len(self.places), len(self.places) + len(missing))))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in learnt)])
        self.lengths = np.concatenate([self.lengths, *(lengths for _, lengths in learnt)])
        order[missing] = [self.places[parts[k]] for k in missing.tolist()]
        return order

    def _together(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of parts that are one word each for the tokenizer, and how many each has."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) == len(parts) and ends[-1] == len(ids):
            return ids, np.diff(ends, prepend=0)
        return self._one_by_one(parts)

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(each) for each in found], np.int64)


def decompose(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, start, length)`` of the pieces of documents of the given lengths."""
    digits = 1 << np.arange(longest.bit_length() - 2, -1, -1)
    counts = np.concatenate([(lengths // longest)[:, None], (lengths[:, None] & digits) > 0], axis=1).astype(np.int64)
    sizes = np.repeat(np.tile(np.concatenate([[longest], digits]), len(lengths)), counts.reshape(-1))
    document = np.repeat(np.arange(len(lengths)), counts.sum(axis=1))
    ends = np.cumsum(sizes)
    before = np.cumsum(lengths) - lengths
    return document, ends - sizes - before[document], sizes


def pack(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         longest: int = 2048, end_id: int = 1) -> DataFrame:
    """The sequences of all documents: ``id, start, length, doc_tokens, input_ids``.

    ``longest`` is a power of two. ``input_ids`` holds little-endian unsigned 32-bit ids;
    ``start`` counts the document's ids before the piece; ``end_id`` closes every document,
    so a null or empty text is one piece of one id. The tokenizer's vocabulary must mark
    word ends; by default it is ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    Repeated rows are packed each; a null id stays null.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": Tokenizer.from_str(file.read())})
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps its copy of a broadcast, and with it the words learnt so far.
        kept = shared.value
        tokenize = kept.setdefault("words", None) or WordTokenizer(kept["tokenizer"])
        kept["words"] = tokenize
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            row = 0
            while row < len(batch):
                to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE, side="right")) - 1)
                cuts = offsets[row : to + 1]
                ids, counts = tokenize(data[cuts[0] : cuts[-1]], cuts - cuts[0])
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                document, start, length = decompose(counts + 1, longest)
                ends = np.concatenate([[0], np.cumsum(length)]) * 4
                pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + document)), pa.array(start), pa.array(length), pa.array((counts + 1)[document]),
                     pieces.cast(pa.binary())], ["id", "start", "length", "doc_tokens", "input_ids"])
                row = to

    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, start bigint, length bigint, doc_tokens bigint, input_ids binary")


def write_buckets(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences at ``path``, one folder for each length, and return them read back.

    Training reads one folder at a time, so that all sequences of a batch are equally long.
    """
    sequences.write.partitionBy("length").parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path).select(sequences.columns)
