"""Ordered, delimited lists per group, built in two phases.

A group may hold a third of all rows (one franchise site, one call-centre
phone). Items are first joined inside buckets of a fixed-length key prefix,
which are small and sort in the same order as the keys, and the buckets are
then joined in prefix order. The expensive sort and concatenation are spread
over many tasks; the last step only joins pre-built pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX_LENGTH = 9


def _field(name: str):
    return lambda x: x[name]


def ordered_joins(
    df: DataFrame,
    group_cols: list[str],
    key_col: str,
    lists: list[tuple[str, str, str]],
    distinct: bool = False,
    prefix_length: int = PREFIX_LENGTH,
) -> DataFrame:
    """Per group, several delimited lists in ``key_col`` order, built in one pass.

    ``lists`` holds (text column, separator, output column). Items sharing a
    key are ordered by their texts. With ``distinct`` each (key, texts) row
    appears once. Keys compare in binary order; a fixed-length prefix of a key
    orders buckets exactly as the keys themselves.
    """
    texts = [t for t, _, _ in lists]
    items = df.select(
        *group_cols,
        F.col(key_col).alias("__k"),
        *[F.col(t).alias(f"__t{i}") for i, t in enumerate(texts)],
    )
    if distinct:
        items = items.distinct()
    items = items.withColumn("__b", F.substring("__k", 1, prefix_length))
    entry = F.struct("__k", *[f"__t{i}" for i in range(len(texts))])
    pieces = items.groupBy(*group_cols, "__b").agg(F.array_sort(F.collect_list(entry)).alias("__s"))
    pieces = pieces.select(
        *group_cols,
        "__b",
        *[
            F.array_join(F.transform("__s", _field(f"__t{i}")), sep).alias(f"__p{i}")
            for i, (_, sep, _) in enumerate(lists)
        ],
    )
    bucket = F.struct("__b", *[f"__p{i}" for i in range(len(lists))])
    grouped = pieces.groupBy(*group_cols).agg(F.array_sort(F.collect_list(bucket)).alias("__g"))
    return grouped.select(
        *group_cols,
        *[
            F.array_join(F.transform("__g", _field(f"__p{i}")), sep).alias(out)
            for i, (_, sep, out) in enumerate(lists)
        ],
    )


def ordered_join(
    df: DataFrame,
    group_cols: list[str],
    key_col: str,
    text_col: str,
    sep: str,
    out_col: str,
    distinct: bool = False,
    prefix_length: int = PREFIX_LENGTH,
) -> DataFrame:
    """Per group, ``text_col`` values joined by ``sep`` in ``key_col`` order."""
    return ordered_joins(df, group_cols, key_col, [(text_col, sep, out_col)], distinct, prefix_length)
