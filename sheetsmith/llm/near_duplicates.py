"""Near-duplicate documents: SuperMinHash signatures, banding, verification, union-find.

Two documents are linked when the Jaccard similarity of their sets of word shingles reaches
a threshold; groups are the connected components of the links.

1. One pass over the texts gives each document the size and a fingerprint of its shingle set,
   and band keys from a SuperMinHash signature. A slot of the signature holds the least
   ``level + fraction`` over all shingles, where a shingle visits the slots in its own random
   order, one per level. Slots are thus filled evenly, which lowers the variance, and a text
   is finished once every slot is filled.
2. Documents with equal sets collapse into one representative before anything is compared.
3. In each band bucket members are compared with one leader only. Members that this leaves in
   other components than the rest of their bucket are then compared across components, so no
   link is lost and a group of k near copies costs about k comparisons, not k * k. There a
   parity table of each set comes first: two tables differ in at most as many bits as the
   sets in elements, which rules out pairs just under the threshold without their texts.
4. Every candidate pair is confirmed on its full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetsmith.llm.components import components
from sheetsmith.llm.words import WordHasher, Words, distinct, mix, portions, windows
from sheetsmith.session import Scratch, materialize

_UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)
_PARITY_BITS = 1024


def super_minhash(sets: Words, slots: int) -> np.ndarray:
    """One row of ``slots`` values per set; sets without elements keep the unset value."""
    found = np.full((len(sets.counts), slots), _UNSET)
    flat = found.reshape(-1)
    owner = np.repeat(np.arange(len(sets.counts)), sets.counts)
    elements, draws = sets.hashes, []
    for level in range(slots):
        random = mix(elements + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        drawn = (level + (random >> np.uint64(33)) % np.uint64(slots - level)).astype(np.int64)
        # The slot that a shuffle of 0..slots-1 by these draws puts at this level.
        slot = drawn.copy()
        for before in range(level - 1, -1, -1):
            slot[slot == draws[before]] = before
        value = np.uint64(level << 32) | (random & np.uint64(0xFFFFFFFF))
        np.minimum.at(flat, owner * slots + slot, value)
        open_sets = (found == _UNSET).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        draws.append(drawn)
        if going.mean() < 0.7:
            owner, elements = owner[going], elements[going]
            draws = [d[going] for d in draws]
    return found


def parities(sets: Words) -> np.ndarray:
    """One row of 64-bit numbers per set: whether an odd number of elements falls on each bit."""
    owner = np.repeat(np.arange(len(sets.counts)), sets.counts)
    place = (sets.hashes % np.uint64(_PARITY_BITS)).astype(np.int64)
    odd = np.bincount(owner * _PARITY_BITS + place, minlength=len(sets.counts) * _PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(len(sets.counts), -1)


def _signatures(width: int, bands: int, rows: int):
    slots = bands * rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, part in portions(batch, 1):
                sets = distinct(windows(hasher(part.column(1)), width, whole_if_shorter=True))
                total = np.concatenate([[np.zeros(2, np.uint64)], np.cumsum(
                    np.stack([mix(sets.hashes), mix(~sets.hashes)], axis=1), axis=0, dtype=np.uint64)])
                prints = total[sets.starts[1:]] - total[sets.starts[:-1]]
                signature = mix(super_minhash(sets, slots).reshape(-1)).reshape(-1, slots)
                keys = np.zeros((len(part), bands), dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
                for j in range(rows):
                    keys = keys * np.uint64(0xD6E8FEB86659FD93) + signature[:, j::rows]
                # Two bits of each slot, 32 slots to a number.
                sketch = np.zeros((len(part), -(-slots // 32)), dtype=np.uint64)
                for k in range(slots):
                    sketch[:, k // 32] |= (signature[:, k] & np.uint64(3)) << np.uint64(2 * (k % 32))
                lists = [pa.ListArray.from_arrays(
                    pa.array(np.arange(len(part) + 1, dtype=np.int32) * table.shape[1]), pa.array(table.view(np.int64).reshape(-1)))
                    for table in (sketch, mix(keys), parities(sets))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sets.counts), *(pa.array(prints[:, i].view(np.int64)) for i in (0, 1)), *lists],
                    ["id", "n_shingles", "print_a", "print_b", "sketch", "bands", "parity"])

    return run


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, part in portions(batch, 2):
                one, two = (distinct(windows(hasher(part.column(k)), width, whole_if_shorter=True)) for k in (2, 3))
                row = np.repeat(np.arange(len(part)), one.counts + two.counts)
                both = np.empty(len(row), dtype=np.uint64)
                at = np.repeat(two.starts[:-1], one.counts) + np.arange(len(one.hashes))
                both[at] = one.hashes
                at = np.repeat(one.starts[1:], two.counts) + np.arange(len(two.hashes))
                both[at] = two.hashes
                union = distinct(Words(both, one.counts + two.counts)).counts
                shared = one.counts + two.counts - union
                linked = (union > 0) & (100 * shared >= percent * union)
                yield part.select([0, 1]).filter(pa.array(linked))

    return run


def near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    bands: int = 32,
    rows: int = 5,
) -> DataFrame:
    """``(id, n_shingles, component)`` for every row of ``docs``.

    ``id_col`` holds integers. ``component`` is the smallest id reachable over links of
    ``percent`` or more similarity between sets of ``width``-word shingles. A text with fewer
    words has one shingle, all its words. A null text, or one without words, has none and is
    linked with nothing. Rows that repeat an id count as one document for links. A row with
    a null id has a null component. 32 bands of 5 rows miss a pair at 80 percent with a
    probability of about 3e-6. Intermediate tables go to ``scratch``, which the caller clears
    once the result is written.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(
        docs.mapInArrow(
            _signatures(width, bands, rows),
            "id bigint, n_shingles bigint, print_a bigint, print_b bigint, sketch array<bigint>, bands array<bigint>, parity array<bigint>"),
        scratch.path("signatures"),
    )
    prints = ["n_shingles", "print_a", "print_b"]
    sets = materialize(
        signed.where("id is not null and n_shingles > 0").groupBy(*prints)
        .agg(F.min("id").alias("set_id"), F.count("*").alias("copies"),
             *(F.first(c).alias(c) for c in ("sketch", "bands", "parity"))),
        scratch.path("sets"),
    )
    members = sets.select(F.col("set_id").alias("id"), "n_shingles", "sketch", F.posexplode("bands").alias("at", "band"))
    shared = members.groupBy("band").agg(
        F.count("*").alias("n"), F.min(F.struct(F.xxhash64("band", "id").alias("draw"), F.col("id"), F.col("n_shingles"),
                                                F.col("sketch"))).alias("lead")).where("n > 1")
    members = materialize(members.join(shared.select("band", "lead"), "band"), scratch.path("members"))
    texts = materialize(
        docs.join(materialize(members.select("id").distinct(), scratch.path("involved")), "id")
        .groupBy("id", F.xxhash64("text")).agg(F.first("text").alias("text")).select("id", "text"),
        scratch.path("texts"),
    )

    def similar(a: str, b: str):
        # Unequal slots show in their two bits three times in four. The margin is 4.5 standard
        # deviations at the threshold.
        pairs = [F.get(f"{a}sketch", F.lit(k)).bitwiseXOR(F.get(f"{b}sketch", F.lit(k))) for k in range(-(-bands * rows // 32))]
        unequal = sum((F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))) for x in pairs), F.lit(0))
        p, n = (1 - percent / 100) * 0.75, bands * rows
        sizes = F.greatest(f"{a}n_shingles", f"{b}n_shingles") * percent <= F.least(f"{a}n_shingles", f"{b}n_shingles") * 100
        return sizes & (unequal <= n * p + 4.5 * (n * p * (1 - p)) ** 0.5)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Links among candidate pairs (a, b), judged on the full sets."""
        one, two = (texts.select(F.col("id").alias(k), F.col("text").alias(f"text_{k}")) for k in ("a", "b"))
        return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(
            _confirm(width, percent), "a bigint, b bigint")

    led = members.where(F.col("id") != F.col("lead.id")).where(
        similar("", "lead.")).select(F.least("id", "lead.id").alias("a"), F.greatest("id", "lead.id").alias("b")).distinct()
    links = materialize(confirmed(led), scratch.path("links"))
    roots = components(links, scratch)

    placed = materialize(
        members.join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select("band", "at", "id", "n_shingles", "sketch", F.coalesce("root", "id").alias("root")),
        scratch.path("placed"),
    )
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    tags = sets.select(F.col("set_id").alias("id"), "parity", F.transform("bands", lambda band: F.shiftright(band, 32).cast("int")).alias("tags"))
    apart = materialize(placed.join(mixed, "band").join(tags, "id"), scratch.path("apart"))
    left, right = apart.alias("l"), apart.alias("r")
    # A pair that meets in several bands is taken in the first one.
    met = F.exists(F.zip_with(F.slice("l.tags", F.lit(1), F.col("l.at")), F.slice("r.tags", F.lit(1), F.col("l.at")), lambda x, y: x == y), lambda x: x)
    differing = sum((F.bit_count(F.get("l.parity", F.lit(k)).bitwiseXOR(F.get("r.parity", F.lit(k)))) for k in range(_PARITY_BITS // 64)), F.lit(0))
    close = differing * (100 + percent) <= (F.col("l.n_shingles") + F.col("r.n_shingles")) * (100 - percent)
    crossing = left.join(
        right, (F.col("l.band") == F.col("r.band")) & (F.col("l.root") < F.col("r.root")) & similar("l.", "r.") & close & ~met,
    ).select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct()
    more = materialize(confirmed(crossing.join(led, ["a", "b"], "left_anti")), scratch.path("more"))
    groups = sets.select(*prints, "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        *prints, F.coalesce("root", "set_id").alias("component"))
    if not more.isEmpty():
        # Only the components found so far have to be joined, not their members anew.
        between = more.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left").select(
            F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")).distinct()
        groups = groups.join(components(between, scratch).withColumnRenamed("node", "component"), "component", "left").select(
            *prints, F.coalesce("root", "component").alias("component"))
    groups = materialize(groups, scratch.path("groups"))
    return signed.select("id", *prints).join(groups, prints, "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))


def surplus_documents(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``(id, copy)`` for ids that should not stay as they are.

    ``copy`` is true if the document is a near copy of one with a smaller id, and false if it
    stays, but several rows repeat its id. ``options`` are those of :func:`near_duplicates`.
    """
    groups = near_duplicates(docs, scratch, id_col, text_col, **options).where("id is not null")
    return groups.groupBy("id").agg(F.max(F.col("id") != F.col("component")).alias("copy"), F.count("*").alias("rows")).where("copy or rows > 1").select("id", "copy")


def without_surplus(docs: DataFrame, surplus: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    ``surplus`` is what :func:`surplus_documents` found, as a stored table. Of rows that repeat
    an id one stays; rows without an id all stay.
    """
    repeated = docs.join(surplus.where("not copy").select(F.col("id").alias(id_col)), id_col, "left_semi").select(docs.columns)
    return docs.join(surplus.select(F.col("id").alias(id_col)), id_col, "left_anti").select(docs.columns).union(repeated.dropDuplicates([id_col]))
