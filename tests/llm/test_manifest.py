"""The Merkle manifest against trees built with plain lists."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from registrar.llm import manifest

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v) for v in row]
    return digest("-" if v is None else f"{len(v.encode())}:{v}" for v in values)


def proofs(digests):
    """The root, and for every leaf its siblings (before, after) level by level."""
    steps, owners = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        parents, held = [], []
        for a in range(0, len(digests), 8):
            run = digests[a : a + 8]
            for k in range(len(run)):
                for leaf_number in owners[a + k]:
                    steps[leaf_number].append((run[:k], run[k + 1 :]))
            parents.append(digest(run))
            held.append(sum(owners[a : a + 8], []))
        digests, owners = parents, held
    return digests[0], steps


def fold(value, steps):
    for before, after in steps:
        value = digest([*before, value, *after])
    return value


def expected(rows, copies):
    """Rows as the audit should return them; ``copies`` has the received text of each row."""
    groups = {}
    for row, copy in zip(rows, copies, strict=True):
        groups.setdefault(row[2], []).append((row, copy))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda rc: (rc[0][0] is not None, rc[0][0] or 0, leaf(rc[0])))
        trees[name] = proofs([leaf(row) for row, _ in groups[name]])
    root, above = proofs([trees[name][0] for name in names])
    found = []
    for name, upper in zip(names, above, strict=True):
        subroot, steps = trees[name]
        for (row, copy), own in zip(groups[name], steps, strict=True):
            path = own + upper
            folded = fold(leaf((*row[:4], copy)), path)
            siblings = digest(s for before, after in path for s in (*before, *after))
            found.append((row[0], leaf(row), subroot, root, siblings, folded, folded == root))
    return found


def check(spark, rows, copies):
    schema = "doc_id long, source string, lang string, n_chars int, text string, copy string, tree string"
    docs = spark.createDataFrame([(*r, c, "x") for r, c in zip(rows, copies, strict=True)], schema)
    found = [tuple(r) for r in manifest.audit(docs, {"text": "copy"}).collect()]
    assert sorted(found, key=repr) == sorted(expected(rows, copies), key=repr)


@pytest.mark.parametrize("sizes", [(1,), (8, 1, 9), (4096, 4097, 64, 65), (9000,)])
def test_proofs_match_plain_trees(spark, sizes):
    rows = [(i * 3 - 50, "s", f"l{g}", i, f"Text É {i}") for g, n in enumerate(sizes) for i in range(n)]
    check(spark, rows, [r[4].lower() if k % 5 == 0 else r[4] for k, r in enumerate(rows)])


def test_nulls_repeated_rows_and_empty_table(spark):
    rows = [(1, None, None, None, None), (1, None, None, None, None), (1, "", "", 0, ""), (None, "a", "de", 1, "A")]
    rows += [(None, "a", "de", 1, "B"), (2, "a", "Ü", 1, "B"), (2, "a", "z", 1, "B")]
    check(spark, rows, [None, "", "", "a", "B", "B", "B"])
    empty = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string")
    assert manifest.audit(empty, {}).count() == 0


def test_nodes_of_a_subtree_lie_together():
    for depths in range(1, 6):
        places = np.concatenate(manifest.addresses(depths))
        assert sorted(places) == list(range(len(places)))
    # A tree of four depths is one block of two depths and 64 such blocks below it.
    below = manifest.addresses(4)
    assert [p[0] for p in below] == [0, 1, 9, 10]
    assert below[3][:8].tolist() == list(range(10, 18))
    assert below[2][1] == 18
