"""A Merkle tree over a table: proof that each record is still what it was.

Records of a group, ordered by id, are the leaves of the group's tree; every
eight neighbours share a parent whose digest covers theirs. The groups' roots
are joined to one root in the same way.

A tree is stored as aligned subtrees of ``8 ** HEIGHT`` leaves, one row each,
and the roots of these blocks are the leaves of the next layer of subtrees.
Inside a row the nodes lie in van Emde Boas order: a subtree is cut at half
its height, first comes the upper part, then each lower part, all of them
ordered in the same way. So a path from a leaf to the root touches few
stretches of memory, whatever their size. ``addresses`` computes where a node
lies; building and looking up siblings both go by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.llm.storage import stage
from registrar.operators.joins import attach_row, broadcast_if_small
from registrar.operators.numbering import number_rows

WAYS = 8
HEIGHT = 4
BLOCK = WAYS**HEIGHT
SUBTREE = "tree string, block long, leaves int, root string, nodes binary"
# A step up from a node: hex digests of the siblings before and after it.
STEPS = "array<struct<before: binary, after: binary>>"
STEPS_TYPE = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
DIGEST = np.dtype("S64")


@dataclass(frozen=True)
class Manifest:
    """Layers of subtrees, from the leaves up: those of the groups' trees, and those that join their roots.

    ``roots`` has each group's ``tree``, its root's ``digest`` and its ``place`` among the groups.
    """

    groups: list[DataFrame]
    joining: list[DataFrame]
    roots: DataFrame


def record_digest(*columns: str | Column) -> Column:
    """Hex digest of a record: each value with its length in bytes, ``-`` for null."""
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


@lru_cache
def addresses(depths: int) -> list[np.ndarray]:
    """Places of a subtree's nodes in van Emde Boas order, for each depth from the root down."""
    if depths == 1:
        return [np.zeros(1, dtype=np.int64)]
    upper, lower = addresses(depths // 2), addresses(depths - depths // 2)
    start, size = sum(map(len, upper)), sum(map(len, lower))
    parts = start + size * np.arange(WAYS ** len(upper))[:, None]
    return upper + [(parts + places).ravel() for places in lower]


def _height(leaves: int) -> int:
    """The smallest height that holds so many leaves."""
    height = 0
    while WAYS**height < leaves:
        height += 1
    return height


def _parents(digests: np.ndarray) -> np.ndarray:
    """Digests of every eight neighbours; the last may be fewer."""
    data, step = digests.tobytes(), WAYS * DIGEST.itemsize
    found = [sha256(data[a : a + step]).hexdigest().encode() for a in range(0, len(data), step)]
    return np.array(found, dtype=DIGEST)


def plant(digests: np.ndarray) -> bytes:
    """The stored nodes of a subtree over the given leaves."""
    height = _height(len(digests))
    places = addresses(height + 1)
    nodes = np.zeros(sum(map(len, places)), dtype=DIGEST)
    for depth in range(height, -1, -1):
        nodes[places[depth][: len(digests)]] = digests
        digests = _parents(digests) if depth else digests
    return nodes.tobytes()


class Subtree:
    """A stored subtree, its root's digest, and the steps from that to the root of everything.

    The last subtree of several may be lower than the others; its root then
    has single parents up to their height.
    """

    def __init__(self, block: int, leaves: int, nodes: bytes, above: list[tuple[bytes, bytes]] = ()):
        height = _height(leaves)
        self.root = nodes[: DIGEST.itemsize]
        self.above = [(b"", b"")] * (HEIGHT - height if block else 0) + list(above)
        self.layers = []
        stored = np.frombuffer(nodes, dtype=DIGEST)
        for places in addresses(height + 1)[:0:-1]:
            self.layers.append(stored[places[:leaves]].tobytes())
            leaves = -(-leaves // WAYS)

    def steps(self, leaf: int) -> list[tuple[bytes, bytes]]:
        """A leaf's siblings on every step from it to the root of everything."""
        found, size, run = [], DIGEST.itemsize, WAYS * DIGEST.itemsize
        for layer in self.layers:
            at = leaf * size
            start = at - at % run
            found.append((layer[start:at], layer[at + size : start + run]))
            leaf //= WAYS
        return found + self.above


def fold(digest: bytes, steps: list[tuple[bytes, bytes]]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for before, after in steps:
        digest = sha256(before + digest + after).hexdigest().encode()
    return digest


def _plant_block(key: tuple, rows: pa.Table) -> pa.Table:
    nodes = plant(np.array(rows.sort_by("place").column("digest").to_pylist(), dtype=DIGEST))
    tree, block = (k.as_py() for k in key)
    root = fold(nodes[: DIGEST.itemsize], Subtree(block, len(rows), nodes).above).decode()
    columns = [[tree], [block], pa.array([len(rows)], pa.int32()), [root], [nodes]]
    return pa.table(columns, names=["tree", "block", "leaves", "root", "nodes"])


def _layers(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All layers of subtrees over leaves (``tree, place, digest``), and each tree's root."""
    layers = []
    while True:
        blocks = leaves.select("tree", F.expr(f"place div {BLOCK}").alias("block"), "place", "digest")
        layers.append(stage(blocks.groupBy("tree", "block").applyInArrow(_plant_block, SUBTREE), "subtrees"))
        leaves = layers[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("digest"))
        if leaves.filter("place > 0").isEmpty():
            return layers, leaves


def place_records(rows: DataFrame) -> DataFrame:
    """Rows of ``tree, doc_id, digest, received`` with each one's ``place`` in its tree, from 0.

    Sorts all rows by ranges and counts each range's rows of a tree, so a tree
    of any size is spread over many tasks. Of equal records, those received
    unchanged come first, so that each gets the same proof in every run.
    """
    order = ["tree", "doc_id", "digest", F.col("received") != F.col("digest"), "received"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stage(
        ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")),
        "ordered-records",
    )
    runs = ordered.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")
    shifts = runs.select("tree", "part", shift.alias("shift"))
    placed = ordered.join(broadcast_if_small(shifts), ["tree", "part"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def build(records: DataFrame) -> Manifest:
    """The manifest of placed records (see :func:`place_records`)."""
    groups, roots = _layers(records)
    roots = stage(number_rows(roots.select("tree", "digest"), ["tree"], start=0, name="place"), "group-roots")
    joining, _ = _layers(roots.withColumn("tree", F.lit("")))
    return Manifest(groups, joining, roots)


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every leaf of each subtree, the steps from it to the root of everything."""
    for batch in batches:
        for row in batch.to_pylist():
            above = [(s["before"], s["after"]) for s in row["above"]]
            part = Subtree(row["block"], row["leaves"], row["nodes"], above)
            steps = [[{"before": b, "after": a} for b, a in part.steps(k)] for k in range(row["leaves"])]
            places = pa.array(np.arange(row["leaves"]) + row["block"] * BLOCK)
            trees = pa.array([row["tree"]] * len(places), pa.string())
            yield pa.RecordBatch.from_arrays([trees, places, pa.array(steps, STEPS_TYPE)], names=["tree", "block", "above"])


def _with_steps(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest layer's subtrees, each with the steps above it; ``above`` has those of the highest."""
    for layer in layers[:0:-1]:
        above = layer.join(above, ["tree", "block"]).mapInArrow(_expand, f"tree string, block long, above {STEPS}")
    return layers[0].join(above, ["tree", "block"])


def _check_block(rows: pa.Table, subtrees: pa.Table) -> pa.Table:
    """Fold every received record of one subtree to a root."""
    (row,) = subtrees.to_pylist()
    above = [(s["before"], s["after"]) for s in row["above"]]
    part = Subtree(row["block"], row["leaves"], row["nodes"], above)
    proofs, folded = [], []
    for place, received in zip(*(rows.column(c).to_pylist() for c in ("place", "received")), strict=True):
        steps = part.steps(place % BLOCK)
        proofs.append(sha256(b"".join(before + after for before, after in steps)).hexdigest())
        folded.append(fold(received.encode(), steps).decode())
    columns = [rows.column("doc_id"), rows.column("tree"), rows.column("digest"), proofs, folded]
    return pa.table(columns, names=["doc_id", "tree", "leaf", "proof_sha256", "folded_root"])


def verify(manifest: Manifest, records: DataFrame) -> DataFrame:
    """Check placed records as ``received`` (a digest each) against the manifest.

    One row per record: ``doc_id, leaf`` (its digest in the manifest),
    ``subroot`` (of its group), ``root``, ``proof_sha256`` (of all siblings on
    its way up, in order), ``folded_root`` (what the received digest and the
    siblings lead to) and ``verified``: whether that is the root.
    """
    none = F.array().cast(STEPS)
    top = manifest.joining[-1].select("tree", "block", none.alias("above"))
    joined = _with_steps(manifest.joining, top).mapInArrow(_expand, f"tree string, block long, above {STEPS}")
    above = manifest.roots.join(joined.select(F.col("block").alias("place"), "above"), "place")
    subtrees = _with_steps(manifest.groups, above.select("tree", F.lit(0).cast("long").alias("block"), "above"))
    blocks = records.select("tree", F.expr(f"place div {BLOCK}").alias("block"), "doc_id", "place", "digest", "received")
    checked = (
        blocks.groupBy("tree", "block")
        .cogroup(subtrees.groupBy("tree", "block"))
        .applyInArrow(_check_block, "doc_id long, tree string, leaf string, proof_sha256 string, folded_root string")
    )
    root = manifest.joining[-1].select(F.col("root"))  # the highest layer is one subtree
    subroots = broadcast_if_small(manifest.roots.select("tree", F.col("digest").alias("subroot")))
    return attach_row(checked.join(subroots, "tree"), root).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def audit(
    docs: DataFrame,
    received: dict[str, str],
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "lang",
    id_column: str = "doc_id",
) -> DataFrame:
    """Build the manifest of a table and check copies of its columns against it.

    ``received`` names, for each column that came back from elsewhere, the
    column with the copy. The result is that of :func:`verify`.

    Each value of ``group`` has a tree of its own, null included. Rows are
    ordered by id, null ids first, and rows with equal ids by their digests, so
    repeated rows are leaves of their own, those with unchanged copies first. An
    empty table gives no rows. Other columns are ignored.
    """
    records = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"),
        F.col(id_column).cast("long").alias("doc_id"),
        record_digest(*columns).alias("digest"),
        record_digest(*(received.get(c, c) for c in columns)).alias("received"),
    )
    placed = stage(place_records(stage(records, "digests")), "placed-records")
    return verify(build(placed), placed)
