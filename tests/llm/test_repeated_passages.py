"""Removal of repeated passages against a search of all windows of all documents."""

from __future__ import annotations

import random
import re

import numpy as np

from registrar.llm.repeated_passages import common_windows, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_full_search(rows, size):
    """Per row the removed word numbers and the text that stays."""
    first = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - size + 1):
            if i is not None:
                window = tuple(words[k : k + size])
                first[window] = min(i, first.get(window, i))
    found = []
    for i, text in rows:
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - size + 1):
            if i is not None and first[tuple(words[k : k + size])] < i:
                gone |= set(range(k, k + size))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        found.append((i, len(words), sorted(gone), kept))
    return found


def texts_with_shared_passages(seed, n):
    """Made-up texts of random words with passages that many of them share, whole or in part."""
    rng = random.Random(seed)
    passages = [[f"p{k}w{j}" for j in range(rng.choice((12, 13, 14, 60)))] for k in range(12)]
    texts = []
    for _ in range(n):
        words = []
        for _ in range(rng.randrange(5)):
            words += [f"r{rng.randrange(10**6)}" for _ in range(rng.randrange(20))]
            passage = rng.choice(passages[: rng.choice((1, 12))])
            start = rng.choice((0, 0, 1, 5))
            words += passage[start : len(passage) - rng.choice((0, 0, 2))]
        texts.append(rng.choice((" ", "\n\n")).join(words))
    return texts


def check(spark, rows, parts, size=13):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as hash", "1 as doc")
    found = remove_repeated_passages(docs.repartition(parts), size).collect()
    flat = [(r.doc_id, r.n_words, [i for a, b in r.removed for i in range(a, b)], r.text) for r in found]
    assert sorted(flat, key=repr) == sorted(by_full_search(rows, size), key=repr)
    for r in found:
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:], strict=False))


def test_removed_words_match_a_full_search(spark):
    texts = texts_with_shared_passages(3, 300)
    rows = list(zip(random.Random(4).sample(range(-500, 500), 300), texts, strict=True))
    line = " ".join(f"c{k}" for k in range(13))
    rows += [(900, line), (901, line.upper()), (902, f"{line} {line}"), (903, None), (904, ""), (905, " \t")]
    rows += [(906, line), (906, line), (906, line + " more"), (None, line), (None, texts[0]), (None, None)]
    check(spark, rows, 1)
    check(spark, rows, 40)  # copies in different batches


def test_long_text_and_other_window_sizes(spark):
    long = " ".join(f"w{k}" for k in range(150_000))
    rows = [(1, long), (2, "start " + long[: len(long) // 2]), (3, "a b c"), (4, "b c a b c")]
    check(spark, rows, 2)
    check(spark, rows[2:], 2, size=2)


def test_common_windows_are_known_and_few(spark):
    rows = [(i, "same words again " + " ".join(f"u{i}x{k}" for k in range(60))) for i in range(1000)]
    texts = spark.createDataFrame(rows, "doc long, text string").coalesce(2)
    assert len(common_windows(texts, 3)) == 1
    assert common_windows(texts.limit(0), 3).dtype == np.int64


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
