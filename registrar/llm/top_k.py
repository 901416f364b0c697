"""Exact top-k search by inner product over a bit-sliced index.

1. Vector components become integers. Rows are gathered in blocks, and each
   component is stored in slices: one bitmap over the block for every bit.
   The index holds the highest bits only.
2. For a query, slices are added with bitmap arithmetic, each as often as the
   query's component says. That gives a coarse score of all rows, again as
   slices.
3. Going from the most significant slice downward finds the k-th best coarse
   score, and then all rows that may still beat it, given the greatest error
   of a coarse score.
4. Only these rows' scores are computed from the full integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.llm.groups import whole_groups

SCALE = 1024
# Components of a block of rows, and of the queries that a task asks it, at most on average.
BLOCK_VALUES = 1 << 21
# Queries for which building a block's index pays.
FEWEST_QUERIES = 128
# Bits of a component that the index keeps.
KEPT_BITS = 6


def quantised(vector: str) -> Column:
    """floor(1024 x) of every component; null for vectors with a missing or non-finite one."""
    x = F.col(vector)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("long"))
    return F.when(x.isNotNull() & sound & (F.size(x) > 0), whole)


class SlicedIndex:
    """Bitmaps of the highest bits of every component of a block of rows."""

    def __init__(self, values: np.ndarray):
        self.values, self.rows = values, len(values)
        self.least = values.min(axis=0)
        spread = int((values.max(axis=0) - self.least).max())
        self.dropped = max(spread.bit_length() - KEPT_BITS, 0)
        coarse = (values - self.least) >> self.dropped
        words = -(-self.rows // 64)
        bits = np.zeros((values.shape[1], KEPT_BITS, words * 64), dtype=bool)
        for k in range(KEPT_BITS):
            bits[:, k, : self.rows] = (coarse.T >> k) & 1
        self.slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        self.all = np.packbits(np.arange(words * 64) < self.rows, bitorder="little").view(np.uint64)

    def add(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of the coarse scores, lowest first.

        A negative component adds the complement of the slices, which differs
        from subtracting them by the same number for all rows.
        """
        columns: dict[int, list[np.ndarray]] = {}
        size = np.abs(query)
        for shift in range(int(size.max()).bit_length()):
            for sign in (1, -1):
                used = np.flatnonzero((size >> shift & 1).astype(bool) & (np.sign(query) == sign))
                for k in range(KEPT_BITS):
                    found = self.slices[used, k]
                    columns.setdefault(shift + k, []).append(found if sign > 0 else ~found)
        result, weight = [], 0
        while weight in columns:
            stack = np.concatenate(columns.pop(weight))
            while len(stack) > 2:  # full adders: three bits of a weight make one, and one of the next
                third = len(stack) // 3
                a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
                either = a ^ b
                columns.setdefault(weight + 1, []).append((a & b) | (c & either))
                stack = np.concatenate([either ^ c, stack[3 * third :]])
            if len(stack) == 2:
                columns.setdefault(weight + 1, []).append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
            result.append(stack[0] if len(stack) else np.zeros_like(self.all))
            weight += 1
        return result

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Numbers of the rows that may be among the k best."""
        if k >= self.rows or not query.any():
            return np.arange(self.rows)
        slices = self.add(query)
        sure, open_, value, left = np.zeros_like(self.all), self.all, 0, k
        for level in range(len(slices) - 1, -1, -1):
            high = open_ & slices[level]
            n = int(np.bitwise_count(high).sum())
            if n >= left:
                open_, value = high, value | 1 << level
            else:
                sure, open_, left = sure | high, open_ & ~slices[level], left - n
        # Dropped bits change a row's score by up to this much, in units of the coarse score.
        bound = max(value - int(np.abs(query).sum()), 0)
        above, equal = np.zeros_like(self.all), self.all
        for level in range(max(len(slices), bound.bit_length()) - 1, -1, -1):
            if bound >> level & 1:
                equal = equal & slices[level]
            else:
                above, equal = above | (equal & slices[level]), equal & ~slices[level]
        found = np.unpackbits((above | equal).view(np.uint8), bitorder="little")
        return np.flatnonzero(found[: self.rows])

    def search(self, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The k best ids other than the query's own, with their exact scores."""
        rows = self.candidates(query, k + int((ids == own).sum()))
        rows = rows[ids[rows] != own]
        scores = self.values[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:k]
        return [(int(ids[rows[b]]), int(scores[b])) for b in best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, ["width", "block", "part"]):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            group = table.slice(a, b - a)
            asked = group.column("query_no").is_valid().to_numpy(zero_copy_only=False)
            ids, values = group.column("id").to_numpy(), _matrix(group.column("q"))
            if asked.all() or not asked.any():
                continue
            index, names, found = SlicedIndex(values[~asked]), ids[~asked], []
            numbers = group.column("query_no").to_pylist()
            for row in np.flatnonzero(asked):
                best = index.search(names, values[row], ids[row], k)
                found += [(numbers[row], int(ids[row]), i, s) for i, s in best]
            columns = list(zip(*found, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["query_no", "query_id", "vec_id", "score"]
            )


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's k best other rows: ``query_id, rank, vec_id, score``, ties to the smaller id.

    Scores are inner products of floor(1024 x). Vectors that are null, empty
    or hold a null or non-finite component take no part, nor do rows without
    an id; only vectors of equal length are compared. Rows with the query's
    id are its own. A query row that occurs twice is asked once.

    A task holds one block of rows and one part of the queries. Both are as
    large as memory allows, so rows are copied and indexed as seldom as
    possible; only a search too small to busy the cluster has smaller parts.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), quantised(vector).alias("q"), is_query.alias("asked"))
    rows = rows.filter("id is not null and q is not null").withColumn("width", F.size("q"))
    queries = rows.filter("asked").select("id", "q", "width").distinct()
    n, width = rows.agg(F.count("*"), F.max("width")).first()
    asked, held = queries.count(), max(BLOCK_VALUES // (width or 1), 1)
    blocks = -(-n // held) or 1
    idle = -(-vectors.sparkSession.sparkContext.defaultParallelism // blocks)
    parts = max(-(-asked // held), min(idle, -(-asked // FEWEST_QUERIES)), 1)
    number = F.xxhash64("id", "q")

    def spread(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    searched = rows.select(
        "width", F.pmod(number, F.lit(blocks)).cast("int").alias("block"), spread(parts).alias("part"),
        F.lit(None).cast("long").alias("query_no"), "id", "q",
    )
    asking = queries.select(
        "width", spread(blocks).alias("block"), F.pmod(number, F.lit(parts)).cast("int").alias("part"),
        number.alias("query_no"), "id", "q",
    )
    keys = ["width", "block", "part"]
    found = (
        searched.union(asking)
        .repartition(blocks * parts, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(lambda b: _search(b, k), "query_no long, query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
