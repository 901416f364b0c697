"""Packing documents into training sequences with lexically similar neighbours.

1. Every text is encoded once. On the way the tasks count in how many
   documents each token stands; a vocabulary bounds the size of that table.
2. Documents are dealt out by their weightiest token, so similar ones meet,
   and each task cuts its documents into shards of bounded size.
3. A shard is an inverted BM25 index. The next unused document seeds a
   sequence, and its best unused neighbours fill the window. The document
   that no longer fits is cut, and its rest seeds the next sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.encoding import encoder
from registrar.llm.storage import stage

WINDOW = 4096
# Ids of one shard: the reach of a search, and what a task holds in memory.
SHARD_TOKENS = 1 << 20
K1, B = 1.2, 0.75
PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def term_counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids in order and how often each occurs."""
    ordered = np.sort(ids, kind="stable")  # a radix sort for small integers
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[first], np.diff(first, append=len(ids))


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    """Documents as ids; last, a row with the task's document count of every token."""
    encode = encoder(tokenizer)
    counts, rarity = np.zeros(encode.vocabulary, np.int64), np.log2(np.arange(encode.vocabulary) + 2)
    for batch in batches:
        ids, routes = [], []
        for text in batch.column(1):
            found = encode.encode(text.as_py(), end)
            terms, times = term_counts(found)
            counts[terms] += 1
            # Vocabularies number their tokens from common to rare.
            routes.append(int(terms[np.argmax(np.log1p(times) * rarity[terms])]))
            ids.append(found.tobytes())
        columns = [batch.column(0), pa.array(routes, pa.int32()), pa.array(ids, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "route", "ids"])
    columns = [pa.array([None], pa.int64()), pa.array([-1], pa.int32()), pa.array([counts.tobytes()])]
    yield pa.RecordBatch.from_arrays(columns, names=["id", "route", "ids"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for counts in batch.column(0):
            found = np.frombuffer(counts.as_py(), np.int64)
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["term", "n"])


class Shard:
    """An inverted BM25 index over some documents, from which used ones are struck."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        found = [term_counts(d) for d in docs]
        self.terms = [t for t, _ in found]
        sizes = np.array([len(t) for t in self.terms])
        owner = np.repeat(np.arange(len(docs)), sizes)
        terms, times = (np.concatenate([x[k] for x in found]) for k in (0, 1))
        length = np.repeat([len(d) for d in docs], sizes)
        weight = idf[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean_length))
        order = np.argsort(terms, kind="stable")
        self.owner, self.weight = owner[order], weight[order].astype(np.float32)
        self.bounds = np.searchsorted(terms[order], np.arange(len(idf) + 1))
        self.free = np.ones(len(docs), dtype=bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents, from the most to the least similar; ties and others in order."""
        terms = self.terms[seed]
        spans = [slice(a, b) for a, b in zip(self.bounds[terms].tolist(), self.bounds[terms + 1].tolist(), strict=True)]
        owners = np.concatenate([self.owner[s] for s in spans])
        weights = np.concatenate([self.weight[s] for s in spans])
        scores = np.bincount(owners, weights, len(self.free))
        free = np.flatnonzero(self.free)
        return free[np.argsort(-scores[free], kind="stable")]


def fill_windows(
    docs: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int = WINDOW
) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length); only the last may be shorter than the window."""
    shard = Shard(docs, idf, mean_length)
    current, room = [], window
    rest: tuple[int, int] | None = None
    following = 0
    while True:
        if rest is None:
            while following < len(docs) and not shard.free[following]:
                following += 1
            if following == len(docs):
                break
            rest = following, 0
            shard.free[following] = False
        seed = rest[0]
        queue = iter(())
        searched = False
        while rest is not None:
            doc, start = rest
            length = min(len(docs[doc]) - start, room)
            current.append((doc, start, length))
            room -= length
            rest = (doc, start + length) if start + length < len(docs[doc]) else None
            if room == 0:
                yield current
                current, room = [], window
                break
            if rest is None:
                if not searched:
                    queue, searched = iter(shard.neighbours(seed).tolist()), True
                if (found := next(queue, None)) is not None:
                    shard.free[found] = False
                    rest = found, 0
    if current:
        yield current


def halves(length: int) -> Iterator[int]:
    """Powers of two that add up to a length, largest first."""
    while length:
        yield (part := 1 << (length.bit_length() - 1))
        length -= part


def _pack(
    batches: Iterator[pa.RecordBatch],
    idf: np.ndarray,
    mean_length: float,
    dtype: str,
    window: int,
    with_ids: bool,
) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 40

    def packed(names: list, docs: list[np.ndarray]) -> pa.RecordBatch:
        nonlocal number
        rows = []

        def add(doc: int, start: int, length: int, offset: int) -> None:
            ids = docs[doc][start : start + length].astype("<u4").tobytes()
            rows.append(
                (names[doc], start, length, zlib.crc32(ids), len(docs[doc]), number, offset, ids if with_ids else None)
            )

        for pieces in fill_windows(docs, idf, mean_length, window):
            total = sum(length for _, _, length in pieces)
            queue = pieces[::-1]
            for size in [window] if total == window else halves(total):
                offset = 0
                while offset < size:
                    doc, start, length = queue.pop()
                    fits = min(length, size - offset)
                    add(doc, start, fits, offset)
                    offset += fits
                    if fits < length:
                        queue.append((doc, start + fits, length - fits))
                number += 1
        columns = list(zip(*rows, strict=True)) or [[]] * len(PIECES)
        arrays = [pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, schema=PIECES)

    names, docs, held = [], [], 0
    for batch in batches:
        for name, ids in zip(batch.column("id").to_pylist(), batch.column("ids"), strict=True):
            names.append(name)
            docs.append(np.frombuffer(ids.as_py(), dtype))
            held += len(docs[-1])
            if held >= SHARD_TOKENS:
                yield packed(names, docs)
                names, docs, held = [], [], 0
    if docs:
        yield packed(names, docs)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end: int,
    window: int = WINDOW,
    with_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack all texts into sequences of ``window`` ids; returns one row per piece.

    A piece is a run of one document's ids: ``doc_id, start`` (in the
    document), ``length, ids_crc32, doc_tokens, sequence_id, offset`` (in the
    sequence) and ``ids`` (little-endian unsigned 32-bit, null without
    ``with_ids``). Every document ends with the id ``end``, so null and empty
    texts make a piece of that id alone. What is left at the end of a shard
    becomes sequences whose lengths are powers of two, so none needs padding.
    Repeated rows are packed each; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    encoded = stage(
        rows.mapInArrow(
            lambda batches: _encode(batches, tokenizer, end), "id long, route int, ids binary"
        ),
        "encoded",
    )
    vocabulary = encoder(tokenizer)
    counted = (
        encoded.filter("route = -1")
        .select("ids")
        .mapInArrow(_term_counts, "term long, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )
    frequency = np.zeros(vocabulary.vocabulary)
    for row in counted.toLocalIterator():  # at most one row for each entry of the vocabulary
        frequency[row.term] = row.n
    texts = encoded.filter("route >= 0")
    width = np.dtype(vocabulary.dtype).itemsize
    n, total = texts.agg(F.count("*"), F.sum(F.octet_length("ids") / width)).first()
    idf = np.log1p((n - frequency + 0.5) / (frequency + 0.5))
    mean_length, dtype = (total or 1) / max(n, 1), vocabulary.dtype
    spread = texts.repartitionByRange("route", F.xxhash64("id")).sortWithinPartitions(
        "route", F.xxhash64("id"), "id", "ids"
    )
    schema = ", ".join(f"{f.name} {'binary' if f.name == 'ids' else 'long'}" for f in PIECES)
    return spread.mapInArrow(
        lambda batches: _pack(batches, idf, mean_length, dtype, window, with_ids), schema
    )
