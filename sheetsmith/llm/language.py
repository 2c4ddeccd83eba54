"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts become lower-case letters with single marks between words, and runs of one to three of
these characters are counted in hashed buckets. Training sums the counts per language on the
executors; the matrix of log probabilities (buckets by languages) is small whatever the
corpus, and is broadcast. Scoring adds up its rows for each text, a batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetsmith.llm.words import text_bytes

BUCKETS = 1 << 15
LONGEST = 3
UNKNOWN = "und"
_SLICE = 1 << 19


@dataclass
class LanguageModel:
    """Languages with the log probabilities of their n-gram buckets and their log priors."""

    languages: list[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray


class _Grams:
    """N-gram buckets of a string column, in slices that bound the memory in use."""

    def __init__(self) -> None:
        low = [chr(c).lower() if not 0xD800 <= c < 0xE000 else " " for c in range(1 << 16)]
        self.fold = np.array([ord(x[0]) if x[0].isalpha() else 32 for x in low], dtype=np.uint32)

    def __call__(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first row, rows by n-gram start, buckets)``: texts without letters have none."""
        data, offsets = text_bytes(column)
        row = 0
        while row < len(column):
            to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE, side="right")) - 1)
            part = data[offsets[row] : offsets[to]]
            codes = np.frombuffer(part.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
            first = (part & 0xC0) != 0x80
            starts = np.concatenate([[0], np.cumsum(first)])[offsets[row : to + 1] - offsets[row]]
            owner = np.repeat(np.arange(to - row), np.diff(starts))
            wide = codes >= 1 << 16
            letters = self.fold[np.where(wide, 32, codes)]
            for at in np.flatnonzero(wide).tolist():
                if chr(codes[at]).isalpha():
                    letters[at] = codes[at]
            keep = letters != 32  # a letter, or the first mark after one
            keep[1:] |= (letters[:-1] != 32) & (owner[1:] == owner[:-1])
            yield row, *self._runs(letters[keep], owner[keep])
            row = to

    @staticmethod
    def _runs(letters: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(letters)
        buckets = np.zeros((n, LONGEST), dtype=np.int32)
        seen = np.zeros(n, dtype=np.uint32)
        for length in range(1, LONGEST + 1):
            # Runs end at each character; those that would begin in the text before are short.
            inside = np.zeros(n, dtype=bool)
            inside[length - 1 :] = owner[length - 1 :] == owner[: n - length + 1]
            earlier = np.zeros(n, dtype=np.uint32)
            earlier[length - 1 :] = letters[: n - length + 1]
            seen = np.where(inside, (seen + earlier + np.uint32(length)) * np.uint32(0x9E3779B1), seen)
            seen ^= seen >> np.uint32(15)
            buckets[:, length - 1] = seen & np.uint32(BUCKETS - 1)
        return owner, buckets


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 20_000) -> LanguageModel:
    """Fit the model on about ``max_rows`` distinct texts that have a language.

    Each language gives about ``max_rows`` divided by the number of languages, or all its texts if
    it has fewer; what these leave free goes to the others. The texts are chosen by their hash, so
    the same table gives the same model. Priors are the languages' shares of all rows.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()
    left, shares = max_rows, {}
    for k, size in enumerate(sorted(sizes, key=lambda size: (size.texts, size.lang))):
        bound = max(left // (len(sizes) - k), 1)
        left -= min(size.texts, bound)
        if size.texts > bound:
            shares[size.lang] = int((1 << 40) * bound / size.texts)
    if shares:
        share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
        labelled = labelled.where(share.isNull() | (F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < share))
    labelled = labelled.distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, sums = _Grams(), {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in set(langs):
                sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for row, owner, buckets in grams(batch.column(0)):
                of = langs[row + owner]
                for lang in set(of):
                    sums[lang] += np.bincount(buckets[of == lang].reshape(-1), minlength=BUCKETS)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["lang", "bucket", "n"])

    rows = labelled.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(size.lang for size in sizes)
    counts = np.zeros((BUCKETS, max(len(languages), 1)))
    counts[rows["bucket"].to_numpy(dtype=np.int64), rows["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(dtype=np.int64)] = rows["n"]
    priors = np.array([size.n for size in sorted(sizes, key=lambda size: size.lang)] or [1.0])
    smooth = counts + 0.5
    return LanguageModel(languages or [UNKNOWN], np.log(smooth / smooth.sum(axis=0)).astype(np.float32), np.log(priors / priors.sum()))


def language(text: str | Column, model: LanguageModel) -> Column:
    """Struct ``lang, score``: the likeliest language of a text and its posterior probability.

    A null text, or one without a letter, is ``und`` with score 0. The whole text counts,
    and nothing but the text.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grams, known = _Grams(), model
        for column in columns:
            total = np.zeros((len(column), len(known.languages)))
            some = np.zeros(len(column), dtype=bool)
            for row, owner, buckets in grams(column):
                if len(owner):
                    starts = np.flatnonzero(np.diff(owner, prepend=-1))
                    rows = row + owner[starts]
                    counts = np.add.reduceat(sum(known.log_probabilities[buckets[:, k]] for k in range(LONGEST)), starts, axis=0, dtype=np.float64)
                    total[rows], some[rows] = counts, True
            total += known.log_priors
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            best = total.argmax(axis=1)
            score = np.where(some, 1 / odds.sum(axis=1), 0.0)
            names = np.where(some, np.array(known.languages, dtype=object)[best], UNKNOWN)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"])

    # Else a filter on the result would have every text scored twice.
    return identify.asNondeterministic()(text)
