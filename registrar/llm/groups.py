"""Connected components of links between documents, and groups of rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.storage import stage


def whole_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups of rows with equal keys, and the groups' bounds in them.

    The batches come sorted by the keys, which are numbers without nulls. One
    batch and the group that it ends with are in memory at a time.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        if len(table) == 0:
            continue
        columns = [table.column(k).to_numpy() for k in keys]
        changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        bounds = np.concatenate([[0], np.flatnonzero(changed) + 1])
        if len(bounds) > 1:
            yield table.slice(0, bounds[-1]), bounds
        held = table.slice(bounds[-1])
    if held is not None:
        yield held, np.array([0, len(held)])


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it reaches.

    Alternates two steps until nothing changes: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones
    are. Each step is an aggregation and a join, so a node with very many
    links is pre-aggregated and its join can be split.
    """
    pairs = links.select(F.col(left).alias("u"), F.col(right).alias("v")).filter("u <> v")
    pairs = stage(
        pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "links",
    )
    state = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        lowest = lowest.select("u", F.least("u", "m").alias("m"))
        large = (
            both.join(lowest.hint("merge"), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        large = stage(large.filter("u <> v").distinct(), "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest.hint("merge"), "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest)
        pairs = stage(small.filter("u <> v").distinct(), "links")
        total = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if total[0] == 0 or tuple(total) == state:
            break
        state = tuple(total)
    members = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.union(roots)
