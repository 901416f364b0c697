"""Passages that stand in earlier documents too, found by Rabin-Karp hashes of all word windows.

Every run of so many words is a window, and a rolling hash gives all windows of
a text at the cost of its words. Spark gathers equal hashes; where a window
also stands in a document with a smaller id, all its words go. Neighbouring
windows merge into the longest possible intervals.

Very common windows would each fill one task. At most ``SHARE`` windows can
hold more than one in ``SHARE`` of all rows; these are known beforehand, and
only their smallest document of each batch is sent on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.spans import Words, covered, split_words
from registrar.llm.storage import stage
from registrar.llm.words import _power_tables, mix
from registrar.operators.joins import left_join_nullable

SHARE = 10_000
INTERVALS = "array<struct<start: long, end: long>>"


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows inside the rows, and the windows' hashes."""
    up, down = _power_tables(len(words.hashes) + 1)
    sums = np.zeros(len(words.hashes) + 1, dtype=np.uint64)
    np.cumsum(words.hashes * up[: len(words.hashes)], out=sums[1:])
    left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(words.hashes))
    starts = np.flatnonzero(left >= size)
    return starts, mix((sums[starts + size] - sums[starts]) * down[starts]).view(np.int64)


def _windows(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct (hash, document) pairs, ordered so, of some rows at a time."""
    ids = batch.column(0).to_numpy()
    for words in split_words(batch.column(1)):
        starts, hashes = window_hashes(words, size)
        docs = np.repeat(ids[words.row : words.row + words.rows], np.diff(words.bounds))[starts]
        order = np.lexsort((docs, hashes))
        hashes, docs = hashes[order], docs[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
        yield hashes[new], docs[new]


def _counts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The number of windows, without a hash, and how often those occur that are common here."""
    for batch in batches:
        for hashes, _ in _windows(batch, size):
            found, times = np.unique(hashes, return_counts=True)
            common = times > max(1, len(hashes) / SHARE)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None, *found[common].tolist()], pa.int64()),
                    pa.array([len(hashes), *times[common].tolist()], pa.int64()),
                ],
                names=["hash", "n"],
            )


def common_windows(texts: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of at most ``SHARE`` windows, all that hold over two in ``SHARE`` of the rows.

    A window that a batch holds just once is not counted there; such a window
    has no more rows than there are batches.
    """
    counts = texts.mapInArrow(lambda rows: _counts(rows, size), "hash long, n long")
    counts = stage(counts.groupBy("hash").agg(F.sum("n").alias("n")), "window-counts")
    total = counts.filter("hash is null").agg(F.sum("n")).first()[0] or 0
    found = counts.filter(F.col("hash").isNotNull() & (F.col("n") * SHARE > total)).select("hash").collect()
    return np.sort(np.array([r.hash for r in found], dtype=np.int64))


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if len(ordered) == 0:
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _rows(batches: Iterator[pa.RecordBatch], size: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for hashes, docs in _windows(batch, size):
            first = np.ones(len(hashes), dtype=bool)
            first[1:] = hashes[1:] != hashes[:-1]
            sent = first | ~_is_in(hashes, common)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[sent]), pa.array(docs[sent])], names=["hash", "doc"])


def _repeats(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """From rows ordered by hash and document: every later document, or the first one of a common window."""
    last_hash = first_doc = None
    for batch in batches:
        if len(batch) == 0:
            continue
        hashes, docs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[0] = hashes[0] != last_hash
        group = np.cumsum(new)
        firsts = np.append(first_doc if first_doc is not None else docs[0], docs[new])[group]
        shared = _is_in(hashes, common)
        kept = np.where(shared, new, docs != firsts)
        last_hash, first_doc = hashes[-1], firsts[-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[kept]) for x in (hashes, docs, shared)], names=["hash", "doc", "common"]
        )


def _cut(
    batches: Iterator[pa.RecordBatch], size: int, common: np.ndarray, first_docs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, repeated = batch.column(0), batch.column(2)
        for words in split_words(batch.column(1)):
            starts, hashes = window_hashes(words, size)
            gone = np.zeros(len(starts), dtype=bool)
            own = ids.slice(words.row, words.rows)
            known = np.repeat(own.is_valid().to_numpy(zero_copy_only=False), np.diff(words.bounds))[starts]
            docs = np.repeat(own.fill_null(0).to_numpy(), np.diff(words.bounds))[starts]
            if len(common):
                at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                gone = known & (common[at] == hashes) & (first_docs[at] < docs)
            edges = np.searchsorted(starts, words.bounds)
            for k in np.flatnonzero(np.diff(edges)):
                if repeated[words.row + int(k)].is_valid:
                    a, b = edges[k], edges[k + 1]
                    later = repeated[words.row + int(k)].values.to_numpy()
                    gone[a:b] |= np.isin(hashes[a:b], later)
            removed = covered(starts[gone], starts[gone] + size, len(words.starts))
            yield pa.RecordBatch.from_arrays(
                [own, pa.array(np.diff(words.bounds)), _intervals(removed, words.bounds), words.join(~removed)],
                names=["doc_id", "n_words", "removed", "text"],
            )


def _intervals(removed: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The longest stretches of removed words in each row, counted from the row's first word."""
    edge = np.zeros(len(removed) + 1, dtype=bool)
    edge[bounds] = True
    first, last = removed.copy(), removed.copy()
    first[1:] &= ~removed[:-1] | edge[1:-1]
    last[:-1] &= ~removed[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    base = bounds[np.searchsorted(bounds, starts, side="right") - 1]
    parts = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, bounds), pa.int32()), parts)


def remove_repeated_passages(
    docs: DataFrame, size: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document without the passages that documents with smaller ids hold too.

    Returns ``doc_id, n_words, removed`` (intervals of words, counted from 0,
    the end not included) and ``text``, the words that stay with one space
    between them. A word goes if a window of ``size`` words around it also
    stands in a document with a smaller id, whatever goes there.

    Rows that share an id are one document: neither takes words from the other.
    A row without an id neither loses words nor takes any. Null, empty and
    short texts have no window and lose nothing. Other columns are ignored.

    Windows are equal if their 64-bit hashes are: among a billion windows the
    chance of a wrong match is about 3%.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    known = texts.filter("doc is not null and text is not null")
    common = common_windows(known, size)
    rows = known.mapInArrow(lambda batches: _rows(batches, size, common), "hash long, doc long")
    rows = rows.repartition("hash").sortWithinPartitions("hash", "doc")
    repeats = stage(
        rows.mapInArrow(lambda batches: _repeats(batches, common), "hash long, doc long, common boolean"),
        "repeated-windows",
    )
    firsts = dict(repeats.filter("common").select("hash", "doc").collect())  # at most SHARE rows
    first_docs = np.array([firsts[h] for h in common.tolist()], dtype=np.int64)
    later = repeats.filter("not common").groupBy("doc").agg(F.collect_list("hash").alias("hashes"))
    joined = left_join_nullable(texts, later.hint("merge"), "doc")
    return joined.mapInArrow(
        lambda batches: _cut(batches, size, common, first_docs),
        f"doc_id long, n_words long, removed {INTERVALS}, text string",
    )
