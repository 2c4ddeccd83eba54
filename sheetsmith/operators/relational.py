"""Generic DataFrame building blocks used by the document sections.

All of them are declarative DataFrame plans: Catalyst prunes columns and pushes filters
into the scans, and adaptive execution picks broadcast or sort-merge joins from runtime
sizes and splits skewed join partitions (shared content, common vocabulary entries).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetsmith.functions.columns import collect_sorted
from sheetsmith.session import Scratch, materialize


def select_products(df: DataFrame, ids: DataFrame | Iterable[str], column: str = "prodid") -> DataFrame:
    """Restrict ``df`` to the requested keys (product ids by default).

    A DataFrame of ids (first column) becomes a semi join, broadcast by adaptive execution
    when small; a literal list becomes an ``IN`` filter that reaches the Parquet scan.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias(column)).distinct()
        return df.join(wanted, column, "left_semi")
    return df.where(F.col(column).isin(list(ids)))


# Bits of the filter in :func:`join_in_place`. It has a row for every 64 of them, so a few MB at most.
FILTER_BITS = 1 << 24


def join_in_place(rows: DataFrame, ids: DataFrame, key: str, scratch: Scratch, how: str = "left_semi") -> DataFrame:
    """The ``left_semi`` or ``left_anti`` join of ``rows`` with ``ids`` on ``key``, for rows much larger than their keys.

    A plain join shuffles all rows once the ids are too many to broadcast. Here each id sets one bit
    of a filter of bounded size, and a row whose bit is not set has no match. Only keys are shuffled,
    to find those that share a bit with an id without being one. These few are written to
    ``scratch``, which must outlive the result, so their size is known when the rows are joined with them.
    """
    ids = ids.select(F.col(key).cast(rows.schema[key].dataType)).where(F.col(key).isNotNull())
    slot = F.xxhash64(key).bitwiseAND(F.lit(FILTER_BITS - 1))
    word, bit = F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")
    bits = ids.groupBy(word.alias("__word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("__bits"))

    def marked(df: DataFrame) -> DataFrame:
        hit = F.col(key).isNotNull() & F.coalesce(F.getbit("__bits", bit) == 1, F.lit(False))
        return df.withColumn("__word", word).join(F.broadcast(bits), "__word", "left").withColumn("__hit", hit).drop("__word", "__bits")

    strays = materialize(
        marked(rows.select(key)).where("__hit").select(key).distinct().join(ids, key, "left_anti"), scratch.path("strays"))
    if how == "left_semi":
        found = marked(rows).where("__hit").join(strays, key, "left_anti")
    else:
        found = marked(rows).join(strays.withColumn("__stray", F.lit(True)), key, "left").where("not __hit or __stray")
    return found.select(*rows.columns)


def filter_media(df: DataFrame, types: Sequence[int], column: str = "mediatypeid") -> DataFrame:
    """Keep rows of the given media types (NULL types never match)."""
    return df.where(F.col(column).isin(list(types)))


def decode_vocabulary(
    df: DataFrame, vocab: DataFrame, roles: Sequence[tuple[str, str]], id_col: str = "id",
    text_col: str = "text", common: Sequence[str] = (),
) -> DataFrame:
    """Replace id columns with vocabulary texts, one inner join per role.

    ``roles`` pairs an id column of ``df`` with the name of its text column. An id found
    in no vocabulary row drops the line; an id present twice multiplies it. The id columns
    are dropped from the result. ``common`` names id columns whose few ids are shared by all
    lines. For them the vocabulary is first cut to the ids in use, so that adaptive execution
    can broadcast what is left, however large the whole vocabulary is.
    """
    out = df
    for source, target in roles:
        role_vocab = vocab.select(F.col(id_col).alias(source), F.col(text_col).alias(target))
        if source in common:
            role_vocab = role_vocab.join(df.select(source).distinct(), source, "left_semi")
        out = out.join(role_vocab, source, "inner")
    return out.drop(*[source for source, _ in roles])


def max_per_group(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """The largest ``col`` of each group (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(F.max(col).alias(alias))


def groupwise_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """The rows of ``df`` at their group's maximum of ``col``, ties and repeats included.

    The maximum is aggregated map-side and joined back, rather than computed over a window,
    so no group is sorted as a whole. The join itself keeps each group in one task. Rows with a NULL key or value never match.
    """
    top = max_per_group(df, keys, col, "__max")
    # ">=" equals "==" here (nothing exceeds its group's maximum), but unlike an equality
    # it is not folded into the join keys, so the join stays on ``keys`` alone and reuses
    # the partitioning of the aggregation.
    joined = df.join(top, list(keys), "inner").where(F.col(col) >= F.col("__max"))
    return joined.select(*df.columns)


def collect_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[tuple[Column, bool]], value: Column,
    alias: str,
) -> DataFrame:
    """One row per group with its ``value``s as an ordered array (``json_agg``)."""
    return df.groupBy(*keys).agg(collect_sorted(order, value).alias(alias))


def nest_groups(
    df: DataFrame, keys: Sequence[str], head: str, item: Column,
    item_order: Sequence[tuple[Column, bool]], items: str = "items", groups: str = "blocks",
) -> DataFrame:
    """Two levels of nesting: items per (keys, head), then ``{head, items}`` per keys.

    The rows are hash-partitioned on ``keys`` once; both aggregations then run inside
    those partitions (a partitioning on ``keys`` also clusters ``keys + head``), so the
    second level costs no second shuffle. Heads are ordered ascending, NULL last.
    """
    by_head = (
        df.repartition(*[F.col(k) for k in keys])
        .groupBy(*keys, head)
        .agg(collect_sorted(item_order, item).alias(items))
    )
    group = F.struct(F.col(head), F.col(items))
    return by_head.groupBy(*keys).agg(collect_sorted([(F.col(head), False)], group).alias(groups))


def pivot_attributes(
    rows: DataFrame, vocab: DataFrame, entity: str, attribute: str, value_id: str,
    vocab_text: str, columns: Mapping[int, tuple[str, Callable[[Column], Column] | None]],
) -> DataFrame:
    """Entity-attribute-value rows to one wide row per entity and value combination.

    ``columns`` maps an attribute id to its output column and an optional parser (whose
    NULL result drops the value). The rows are read, resolved through the vocabulary and
    shuffled by entity once. A missing attribute drops the entity; repeated attributes or
    vocabulary ids multiply it. An entity's values are held together, as all of their
    combinations are put out anyway.
    """
    if not columns:
        raise ValueError("pivot_attributes needs at least one attribute")
    wanted = rows.where(F.col(attribute).isin(list(columns)) & F.col(entity).isNotNull())
    resolved = wanted.join(vocab, value_id, "inner")
    lists = []
    for attr, (name, parse) in columns.items():
        value = F.col(vocab_text) if parse is None else parse(F.col(vocab_text))
        counts = F.col(attribute) == attr
        if parse is not None:
            counts = counts & value.isNotNull()
        # In a struct, a NULL text is a value like any other.
        lists.append(F.collect_list(F.when(counts, F.struct(value.alias(name)))).alias(name))
    wide = resolved.groupBy(entity).agg(*lists)
    for name, _ in columns.values():
        wide = wide.withColumn(name, F.explode(name)).withColumn(name, F.col(name)[name])
    return wide


def first_row_per_key(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """One value per key: the smallest non-NULL ``col`` (NULL when all are NULL)."""
    return df.groupBy(*keys).agg(F.min(col).alias(alias))


def union_fragments(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` of fragment tables with an ``ordinal`` telling which input a row is from."""
    out = None
    for ordinal, df in enumerate(dfs):
        tagged = df.withColumn("ordinal", F.lit(ordinal))
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("union_fragments needs at least one input")
    return out


def distinct_content(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove duplicate rows over ``cols``."""
    return df.select(*cols).distinct()
