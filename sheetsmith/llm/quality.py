"""Quality rules for documents: text statistics, and closeness to trusted documents.

Two multinomials over hashed word n-grams are estimated, one from trusted documents and one
from the whole corpus. A document's score is the log-likelihood ratio of its n-grams between
them, divided by their number. Everything is DataFrame expressions over each text's array of
words; only n-gram counts, of which there are at most BUCKETS, are aggregated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetsmith.operators.relational import join_in_place
from sheetsmith.session import Scratch, materialize

BUCKETS = 1 << 14
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
SMOOTHING = 30


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it in a lambda."""
    return F.transform(F.array(value), use)[0]


def words_of(text: str | Column) -> Column:
    """The words of a text, as an array; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+"), "")


def without(text: Column, characters: str) -> Column:
    """``text`` with some characters removed."""
    return F.translate(text, characters, "")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, SPACES) != "")
    return bound(lines, lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines)))


def with_hashes(words: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(hashes, pairs)`` with the hashes of the words and of each two neighbours, computed once."""

    def of_hashes(hashes: Column) -> Column:
        pairs = F.transform(F.slice(hashes, 2, F.size(hashes)), lambda second, at: F.xxhash64(F.get(hashes, at), second))
        return bound(pairs, lambda all_pairs: use(hashes, all_pairs))

    return bound(F.transform(words, lambda word: F.xxhash64(word)), of_hashes)


def repeated_words(hashes: Column, pairs: Column) -> Column:
    """How many words lie in runs of WINDOW words that the text holds twice or more."""

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        again = bound(placed, lambda rows: F.filter(rows, lambda row, k: (
            F.coalesce(F.get(rows, k - 1)["run"] == row["run"], F.lit(False)) | F.coalesce(F.get(rows, k + 1)["run"] == row["run"], F.lit(False)))))
        # Runs in text order; each adds the words behind the end of the one before.
        return F.aggregate(
            F.sort_array(F.transform(again, lambda row: row["at"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda done, at: F.struct((done["n"] + at + WINDOW - F.greatest(at, done["end"])).alias("n"), (at + WINDOW).alias("end")),
            lambda done: done["n"])

    # A run is every second pair from its first word on, and its last word.
    runs = F.transform(F.slice(hashes, WINDOW, F.size(hashes)), lambda last, at: F.xxhash64(
        *(F.get(pairs, at + k) for k in range(0, WINDOW - 1, 2)), last))
    return bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))


def ngram_bucket(hashed: Column) -> Column:
    """The bucket of a hashed n-gram."""
    return hashed.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


@dataclass(frozen=True)
class RatioModel:
    """The log ratio of every n-gram bucket, and the least score of a document to keep."""

    weights: tuple[float, ...]
    least: float

    def column(self) -> Column:
        """The weights as a constant array, parsed once when the plan is optimized."""
        return F.split(F.lit(",".join(f"{w:.4g}" for w in self.weights)), ",").cast("array<double>")


def ngram_counts(docs: DataFrame, text_col: str) -> dict[int, int]:
    """How often n-grams of each bucket stand in the texts of ``docs``."""
    grams = docs.select(F.explode(with_hashes(words_of(F.col(text_col)), F.concat)).alias("gram"))
    return {row.bucket: row.n for row in grams.groupBy(ngram_bucket(F.col("gram")).alias("bucket")).agg(F.count("*").alias("n")).collect()}


def train_ratio(docs: DataFrame, trusted: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text") -> RatioModel:
    """Estimate both multinomials and the least score of a document to keep.

    One is counted over every document, the other over every document whose id is in
    ``trusted``. The least score lies twice as far below the lowest percent of trusted scores as
    that lies below their median.
    """
    # Stored, so that the texts meet the ids once, however many ids there are.
    known = materialize(join_in_place(docs.select(id_col, text_col), trusted, id_col, scratch).select(
        F.col(text_col).alias("text")), scratch.path("trusted"))
    corpus, target = ngram_counts(docs, text_col), ngram_counts(known, "text")
    all_n, all_target = (sum(counts.values()) + BUCKETS for counts in (corpus, target))
    model = RatioModel(tuple(
        log((target.get(bucket, 0) + 1) / all_target) - log((corpus.get(bucket, 0) + 1) / all_n) for bucket in range(BUCKETS)), -inf)
    scores = known.select(with_hashes(words_of(F.col("text")), lambda hashes, pairs: ratio_score(hashes, pairs, model)).alias("score"))
    # Of rounded scores there are few different ones to hold, however many documents are trusted.
    low, middle = scores.agg(F.percentile(F.round("score", 4), F.array(F.lit(0.01), F.lit(0.5)))).first()[0] or (-inf, 0.0)
    return replace(model, least=low - 2 * (middle - low))


def ratio_score(hashes: Column, pairs: Column, model: RatioModel) -> Column:
    """Log-likelihood ratio of a text's n-grams over their number; 0 for a text without words.

    SMOOTHING is added to the number, because the mean over a few n-grams says little.
    """
    def total(weights: Column) -> Column:
        singles, doubles = (F.aggregate(grams, F.lit(0.0), lambda done, gram: done + F.get(weights, ngram_bucket(gram))) for grams in (hashes, pairs))
        return singles + doubles

    return bound(model.column(), total) / (2 * F.size(hashes) + SMOOTHING)


def judge_quality(docs: DataFrame, model: RatioModel, text_col: str = "text") -> DataFrame:
    """``docs`` with text statistics, ``score``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over 20 percent of them in repeated runs. ``kept``
    needs a score of the model's ``least`` or more besides. A null or empty text has no words
    and fails. Repeated rows are judged alike. Columns of the added names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept"]
    text = F.coalesce(F.col(text_col), F.lit(""))

    def measures(hashes: Column, pairs: Column) -> Column:
        return F.struct(
            F.size(hashes).cast("bigint").alias("n_words"), repeated_words(hashes, pairs).cast("bigint").alias("n_repeat_words"),
            ratio_score(hashes, pairs, model).alias("score"))

    # The row in a struct, so that none of its columns can clash with the measures.
    kept = [c for c in docs.columns if c not in added or c == text_col]
    judged = docs.select(F.struct(*kept).alias("row"), text.alias("text"), with_hashes(words_of(text), measures).alias("measures"))
    text = F.col("text")
    judged = judged.select("row.*", *(value.alias(name) for name, value in {
        "n_words": F.col("measures.n_words"),
        "word_chars": F.length(without(text, SPACES)).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(without(text, SYMBOLS))).cast("bigint"),
        "n_dup_lines": repeated_lines(text).cast("bigint"),
        "n_repeat_words": F.col("measures.n_repeat_words"),
        "score": F.col("measures.score"),
    }.items()))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= model.least))
