"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from registrar.llm import near_duplicates as module
from registrar.llm.groups import connected_components
from registrar.llm.near_duplicates import estimate, near_duplicates, sketch
from registrar.llm.words import mix, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(text)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    """doc_id -> (set size, smallest linked id), comparing every pair."""
    sets = {i: shingles(t, size) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, i in enumerate(ids):
        for j in ids[:k]:
            a, b = sets[i], sets[j]
            if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                shared = len(a & b)
                if 100 * shared >= percent * (len(a) + len(b) - shared):
                    x, y = sorted((root(i), root(j)))
                    label[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def edited_copies(seed, n):
    """Made-up texts: copies of a few originals with some words replaced."""
    rng = random.Random(seed)
    originals = [[f"w{rng.randrange(900)}" for _ in range(size)] for size in (3, 9, 40, 200)]
    texts = []
    for _ in range(n):
        words = list(rng.choice(originals))
        for _ in range(rng.choice((0, 0, 1, 2, 3, 6))):
            words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, size, percent):
    odd = [None, "", " \t\n", "one", "One", "one two", "one two", "ONE\ttwo", "é", "É", " ", "a" * 3_000_000]
    rows = list(enumerate(odd + edited_copies(1, 500)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in near_duplicates(docs, size, percent).collect()}
    expected = brute_force(rows, size, percent)
    assert found == {i: (n, c, i == c) for i, (n, c) in expected.items()}


@pytest.mark.parametrize("block", [8, 60])
def test_groups_of_many_blocks_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rows = list(enumerate(edited_copies(2, 700)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 3, 85)


def test_stored_documents_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 3, 85).collect()}
    assert found == brute_force(rows, 3, 85)


def test_empty_table_and_clashing_names(spark):
    schema = "doc_id long, text string, id string, band int, component long"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e", "x", 1, 2), (4, "a b c d e", "x", 1, 2), (4, "a b c d e", "x", 1, 2)], schema)
    rows = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert rows == [(4, 1, 4, True), (4, 1, 4, True), (None, 1, None, True)]


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 400).selectExpr("id", "id - 1 AS before")
    found = connected_components(links, "id", "before").collect()
    assert len(found) == 400 and {r.component for r in found} == {0}


def test_sketch_estimates_similarity():
    values = np.unique(mix(np.arange(1, 4001, dtype=np.uint64)))
    rng = np.random.default_rng(3)
    order = rng.permutation(len(values))
    one, other = np.sort(values[order[:3500]]), np.sort(values[order[500:]])
    assert abs(estimate(sketch(one), sketch(other)[None, :])[0] - 0.75) < 0.12


def test_word_hashes_do_not_depend_on_position():
    _, hashes, bounds = next(word_hashes(pa.array(["ab cd", None, "xx AB", "cd", ""])))
    assert bounds.tolist() == [0, 2, 2, 4, 5, 5]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[4] and hashes[0] != hashes[1]


def test_short_texts_lose_no_link(spark):
    """Made-up pairs of short texts of which one has some words more at either end."""
    rng = random.Random(11)
    rows = []
    for k in range(3000):
        words = [f"v{rng.randrange(10**6)}" for _ in range(rng.randrange(8, 16))]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[rng.randrange(2) : len(words) - rng.randrange(2)]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    linked = {r.doc_id for r in found if not r.kept}
    sets = [shingles(text, 5) for _, text in rows]
    true = {2 * k + 1 for k in range(3000) if 100 * len(sets[2 * k] & sets[2 * k + 1]) >= 80 * len(sets[2 * k] | sets[2 * k + 1])}
    assert linked == true and len(true) > 1000


def test_lower_thresholds_are_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates(spark.createDataFrame([], "doc_id long, text string"), percent=79)
