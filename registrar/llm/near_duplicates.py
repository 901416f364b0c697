"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole word-shingle sets.

1. Every text becomes the set of its distinct word shingles. The hash space
   is cut into buckets; a register keeps the smallest hash of its bucket as a
   leading-zero count and ten mantissa bits.
2. Documents with equal sets form a class, and only one of them goes on.
3. Four neighbouring registers make a band; documents that share a band are
   compared by their sketches. Small sets have fewer bands, about one for
   four shingles: more than the shingles in which two similar sets differ, so
   one band at least is equal. From 160 shingles on there are 40 bands, and a
   pair of similarity 0.8 shares none with a chance of about 1e-9. In a set of
   few shingles the equal band may be empty, so these are keys as well.
4. Links between sketches whose estimated similarity (corrected for chance
   collisions of registers) comes near the threshold make clusters. Inside a
   cluster documents are compared on their full sets, unless they are
   connected already.

Large bands and clusters are cut into blocks, so memory stays bounded. Where
there are many blocks, documents are first compared inside each, which connects
most of a group of near copies; only those that stay outside meet other blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.groups import connected_components, whole_groups
from registrar.llm.memory import returns_memory
from registrar.llm.storage import stage
from registrar.llm.words import mix, shingle_set, word_hashes

BANDS, ROWS = 40, 4
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
GROWTH = 1.25
# The class of all sets of over about 160 shingles, which get all bands.
LAST_CLASS = int(math.log(REGISTERS, GROWTH)) + 1
# Documents of a band or cluster that one side of a comparison task holds at most, on average.
BLOCK = 1024
# Up to this many blocks all meet each other. The members of more blocks are first
# dealt to blocks anew this often.
FEW_BLOCKS, DEALS = 8, 2
KEYS = ["team", "one", "other"]
# A member of a band or cluster, the pairs of blocks in which it meets others, and its component if known.
MEMBER = ["team", "id", "meets", "label"]
# Sets up to this size are also compared if they share any shingle.
FEW = 15
# How far an estimate may lie under the threshold and still be checked: over five
# standard deviations of an estimate from this many registers.
MARGIN = 0.2


def sketch(shingles: np.ndarray, size: int = REGISTERS) -> np.ndarray:
    """HyperMinHash registers of a sorted hash set; 0 marks an empty bucket."""
    registers = np.zeros(size, dtype=np.uint16)
    scaled = (shingles >> np.uint64(8)) * np.uint64(size)
    bucket = scaled >> np.uint64(56)
    first = np.flatnonzero(np.diff(bucket, prepend=np.uint64(size)))
    smallest = scaled[first] & np.uint64((1 << 56) - 1)
    mantissa, exponent = np.frexp(np.maximum(smallest, np.uint64(1)).astype(np.float64))
    zeros = 57 - exponent
    bits = ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    registers[bucket[first].astype(np.int64)] = (zeros + 1 << MANTISSA_BITS) | bits
    return registers


def band_keys(shingles: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Keys of a set's non-empty bands.

    Size classes grow by a quarter, the most by which the sizes of two
    similar sets differ; a set also gets the bands of the next class. Unequal
    sets of under four shingles are never similar and get none.
    """
    if len(shingles) < 4:
        return np.zeros(0, dtype=np.int64)
    own = min(int(math.log(len(shingles), GROWTH) + 1e-9), LAST_CLASS)
    keys = [mix(shingles)] if len(shingles) <= FEW else []
    for size_class in range(own, min(own + 1, LAST_CLASS) + 1):
        if size_class < LAST_CLASS:
            registers = sketch(shingles, ROWS * math.ceil(GROWTH ** (size_class + 1) / ROWS))
        band = registers.view(np.uint64)
        used = np.flatnonzero(band)
        keys.append(mix(band[used] + mix(used.astype(np.uint64) + np.uint64(1000 * size_class + 1))))
    return np.concatenate(keys).view(np.int64)


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarities of one sketch with many, less chance collisions.

    Two different minima of similar sets agree in their leading zeros about
    one time in three, and then in all mantissa bits one time in 2^10.
    """
    filled = ((many != 0) | (one != 0)).sum(axis=1)
    equal = ((many == one) & (one != 0)).sum(axis=1)
    chance = 1 / (3 * (1 << MANTISSA_BITS))
    return (equal / np.maximum(filled, 1) - chance) / (1 - chance)


@returns_memory
def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches, bands = [], [], [], []
        for _, hashes, bounds in word_hashes(batch.column(1)):
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                shingles = shingle_set(hashes[a:b], words)
                sizes.append(len(shingles))
                if len(shingles) == 0:
                    keys.append(None)
                    sketches.append(None)
                    bands.append(None)
                    continue
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                registers = sketch(shingles)
                sketches.append(registers.tobytes())
                bands.append(band_keys(shingles, registers))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array(sketches, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            names=["id", "n_shingles", "set_key", "sketch", "bands"],
        )


@returns_memory
def _with_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, hashes, bounds in word_hashes(batch.column(batch.schema.get_field_index("text"))):
            sets = [
                shingle_set(hashes[a:b], words).tobytes()
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            ]
            part = batch.slice(row, len(sets))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(part.schema.get_field_index(c)) for c in MEMBER), pa.array(sets, pa.binary())],
                names=[*MEMBER, "shingles"],
            )


def _same(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    shared = int((b[at] == a).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _near(label: np.ndarray, sizes: np.ndarray, i: int, percent: int) -> np.ndarray:
    """Later members of a size near the i-th one's, not yet connected with it."""
    later = sizes[i + 1 :]
    near = (label[i + 1 :] != label[i]) & (
        100 * np.minimum(later, sizes[i]) >= percent * np.maximum(later, sizes[i])
    )
    return np.flatnonzero(near) + i + 1


def _labels(table: pa.Table, a: int, b: int) -> np.ndarray:
    """A number for each member of a group, the same for those that are connected already."""
    known = table.column("label").slice(a, b - a)
    return np.arange(b - a) if known.null_count else np.unique(known.to_numpy(), return_inverse=True)[1]


def link_sketches(sizes: np.ndarray, sketches: np.ndarray, label: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all members whose sketches come near the threshold."""
    links = []
    for i in range(len(sizes) - 1):
        near = _near(label, sizes, i, percent)
        if len(near):
            near = near[estimate(sketches[i], sketches[near]) >= percent / 100 - MARGIN]
            for j in near:
                if label[j] != label[i]:
                    label[label == label[j]] = label[i]
                    links.append((i, int(j)))
    return links


def link_sets(sets: list[np.ndarray], label: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links of similar sets that connect just the members which all such links connect."""
    if len(sets) == 2:
        return [(0, 1)] if _same(sets[0], sets[1], percent) else []
    links, sizes = [], np.array([len(s) for s in sets])
    sketches = np.stack([sketch(s) for s in sets])
    for i in range(len(sets) - 1):
        near = _near(label, sizes, i, percent)
        if len(near) == 0:
            continue
        likely = estimate(sketches[i], sketches[near])
        order = np.argsort(-likely, kind="stable")
        for j in near[order[likely[order] >= percent / 100 - MARGIN]]:
            if label[j] != label[i] and _same(sets[i], sets[j], percent):
                label[label == label[j]] = label[i]
                links.append((i, int(j)))
    return links


def _pairs(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    at = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[at[:, k]]) for k in (0, 1)], names=["a", "b"])


@returns_memory
def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Candidate links of each band, by sketches."""
    for table, bounds in whole_groups(batches, KEYS):
        ids, sizes = table.column("id").to_numpy(), table.column("n_shingles").to_numpy()
        sketches = b"".join(table.column("sketch").to_pylist())
        sketches = np.frombuffer(sketches, dtype=np.uint16).reshape(-1, REGISTERS)
        links = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a > 1:
                found = link_sketches(sizes[a:b], sketches[a:b], _labels(table, a, b), percent)
                links += [(a + i, a + j) for i, j in found]
        yield _pairs(ids, links)


@returns_memory
def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each cluster, by full sets."""
    for table, bounds in whole_groups(batches, KEYS):
        ids, links = table.column("id").to_numpy(), []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a > 1:
                sets = table.column("shingles").slice(a, b - a).to_pylist()
                found = link_sets([np.frombuffer(s, dtype=np.uint64) for s in sets], _labels(table, a, b), percent)
                links += [(a + i, a + j) for i, j in found]
        yield _pairs(ids, links)


def _meeting(own: Column, other: Column) -> Column:
    return F.struct(own.cast("int").alias("one"), other.cast("int").alias("other"))


def _all_meetings(own: Column, first: Column, end: Column) -> Column:
    """The pairs of a member's own block with the blocks from ``first`` to before ``end``."""
    peers = F.sequence(first, end - 1)
    return F.transform(peers, lambda peer: _meeting(F.least(own, peer), F.greatest(own, peer)))


def _components(
    members: DataFrame,
    describe: Callable[[DataFrame], DataFrame],
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """``node, component`` of the members (``team, id``) that links inside their teams connect.

    ``describe`` adds what ``compare`` needs to find links. In teams of a few
    blocks, every two blocks meet. Teams of more are dealt to blocks anew a few
    times and compared within them.
    Then members outside a team's largest component meet all others, and
    those inside it meet only the ones outside. So a group of near copies is
    not copied to every pair of its blocks.
    """

    def links(rows: DataFrame) -> DataFrame:
        dealt = describe(rows.select(*MEMBER)).select("*", F.inline("meets")).drop("meets")
        return dealt.repartition(*KEYS).sortWithinPartitions(*KEYS, "id").mapInArrow(compare, "a long, b long")

    sizes = stage(members.groupBy("team").agg(F.count("*").alias("n")).filter("n > 1"), "teams")
    members = members.join(sizes.hint("merge"), "team")
    large, blocks = F.col("n") > BLOCK * FEW_BLOCKS, F.ceil(F.col("n") / BLOCK).cast("int")
    deals = F.array(*(_meeting(F.pmod(F.xxhash64("id", "team", F.lit(d)), blocks), F.lit(d)) for d in range(DEALS)))
    meets = F.when(large, deals).otherwise(_all_meetings(F.pmod(F.xxhash64("id"), blocks), F.lit(0), blocks))
    found = connected_components(links(members.withColumns({"meets": meets, "label": F.lit(None).cast("long")})), "a", "b")
    if sizes.filter(large).isEmpty():
        return found

    placed = members.filter(large).join(found.hint("merge"), F.col("id") == F.col("node"), "left")
    placed = placed.select("team", "id", F.coalesce("component", "id").alias("label"))
    parts = placed.groupBy("team", "label").agg(F.count("*").alias("n")).groupBy("team")
    parts = parts.agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("total")).filter("main.n < total")
    parts = stage(parts, "teams")
    if parts.isEmpty():
        return found
    inner = F.ceil(F.col("main.n") / BLOCK).cast("int")
    outer = F.ceil((F.col("total") - F.col("main.n")) / BLOCK).cast("int")
    inside, number = F.col("label") == F.col("main.label"), F.xxhash64("id")
    own = F.when(inside, F.pmod(number, inner)).otherwise(inner + F.pmod(number, outer)).cast("int")
    meets = _all_meetings(own, F.when(inside, inner).otherwise(0), inner + outer)
    more = links(placed.join(parts.hint("merge"), "team").withColumn("meets", meets))
    return connected_components(found.union(more), "node", "component")


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their sets of shingles of ``words`` words have
    a Jaccard similarity of at least ``percent`` hundredths. ``component_id``
    is the smallest id a document reaches over links; ``kept`` tells whether
    it is the document's own.

    A text with fewer words counts as one shingle. Null, empty and blank
    texts have no shingle and link with nothing. Repeated ids count as one
    document, and rows without an id link with nothing. Other columns are
    ignored. ``percent`` must be 80 or more, which the bands are made for.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more: less similar sets may share no band")
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    described = stage(
        texts.mapInArrow(
            lambda batches: _describe(batches, words),
            "id long, n_shingles long, set_key binary, sketch binary, bands array<long>",
        ),
        "sketches",
    )
    classes = (
        described.filter("set_key is not null and id is not null")
        .groupBy("set_key")
        .agg(
            F.min(F.struct("id", "n_shingles", "sketch", "bands")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("set_key", "copies", "first.*")
    )
    classes = stage(classes, "classes")
    sketches = classes.select("id", "n_shingles", "sketch").hint("merge")
    clusters = _components(
        classes.select("id", F.explode("bands").alias("team")),
        lambda rows: rows.join(sketches, "id"),
        lambda rows: _compare(rows, percent),
    )
    clusters = stage(clusters, "clusters")
    groups = _components(
        clusters.select(F.col("node").alias("id"), F.col("component").alias("team")),
        lambda rows: texts.join(rows.hint("merge"), "id").mapInArrow(
            lambda batches: _with_sets(batches, words),
            "team long, id long, meets array<struct<one: int, other: int>>, label long, shingles binary",
        ),
        lambda rows: _confirm(rows, percent),
    )
    copied = classes.filter("copies > 1").select("set_key", F.col("id").alias("first_id"))
    result = (
        described.drop("sketch", "bands")
        .join(copied.hint("merge"), "set_key", "left")
        .withColumn("node", F.coalesce("first_id", "id"))
        .join(groups.hint("merge"), "node", "left")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "node"))
    return result.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == component)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group, with all its columns: the one with the smallest ``doc_id``.

    Of rows that share an id, one stays. Rows without an id all stay.
    """
    ids = near_duplicates(docs, words, percent).filter("doc_id is not null").groupBy("doc_id")
    marked = ids.agg(F.min("kept").alias("stays"), F.count("*").alias("times"))
    marked = stage(marked.filter("not stays or times > 1"), "dropped").withColumnRenamed("doc_id", "marked id")
    joined = docs.join(marked.hint("merge"), docs.doc_id == F.col("marked id"), "left")
    kept = joined.filter("`marked id` is null").select(docs.columns)
    repeated = marked.filter("stays and times > 1")
    if repeated.isEmpty():
        return kept
    return kept.union(joined.filter("stays and times > 1").dropDuplicates(["doc_id"]).select(docs.columns))
