"""Periodic runs against a search that tries every start and period."""

from __future__ import annotations

import hashlib
import random
import re

from registrar.llm.periodic_runs import periodic_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_trial(words, min_words, min_repeats):
    """(start, length, period) of every run, comparing words one by one."""
    found, n = set(), len(words)
    for period in range(1, n // min_repeats + 1):
        i = 0
        while i + period < n:
            if words[i] != words[i + period]:
                i += 1
                continue
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            found.add((i, j - i + period, period))
            i = j
    runs = []
    for start, length, period in sorted(found):
        part = words[start : start + length]
        smallest = min(p for p in range(1, period + 1) if part[p:] == part[:-p])
        if smallest == period and length >= max(min_words, min_repeats * period):
            runs.append((start, length, period))
    return runs


def collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def looping_texts(seed, n):
    """Made-up texts from few words, in which some stretches are repeated, also inside each other."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = []
        while len(words) < rng.choice((0, 5, 60, 300)):
            part = [rng.choice("abcD") for _ in range(rng.randrange(1, 12))]
            part = part * rng.choice((1, 1, 2, 3, 5, 9)) + part[: rng.randrange(len(part) + 1)]
            words += part * rng.choice((1, 1, 1, 3))
        texts.append(rng.choice((" ", "\n", " \t")).join(words))
    return texts


def test_runs_and_collapsed_texts_match_a_full_search(spark):
    odd = [None, "", " \n\t ", "a", "x " * 5000, "é " * 30 + "É " * 30, " " + "p q  " * 40, "a b c " * 8 + "a"]
    texts = odd + looping_texts(7, 250)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for min_words, min_repeats in ((24, 3), (5, 3), (8, 4)):
        found = {r.doc_id: r for r in periodic_runs(docs, min_words, min_repeats).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            if text is not None and len(text) > 5000:
                continue
            words = WORD.findall(text or "")
            runs = runs_by_trial(words, min_words, min_repeats)
            assert [tuple(r) for r in found[i].runs] == runs, text
            assert found[i].collapsed == collapse(words, runs)
    assert [tuple(r) for r in found[4].runs] == [(0, 5000, 1)]
    assert found[4].collapsed == "x"


def test_digests_name_the_strongest_run(spark):
    text = "a b " * 12 + "stop " + "c d e f " * 6 + "end " + "g h " * 12
    docs = spark.createDataFrame([(1, text), (2, "no run"), (2, "no run"), (None, None)], "doc_id long, text string")
    rows = run_digests(periodic_runs(docs)).collect()
    first = next(r for r in rows if r.doc_id == 1)
    assert first.n_runs == 3
    assert (first.start, first.length, first.period, first.exponent_milli) == (0, 24, 2, 12000)
    listed = "0,24,2\n25,24,4\n50,24,2\n"
    assert first.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b stop c d e f end g h").hexdigest()
    none = [r for r in rows if r.doc_id != 1]
    assert len(none) == 3
    assert all(r.n_runs == 0 and r.start is None and r.exponent_milli is None for r in none)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
