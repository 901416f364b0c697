"""Stretches of a text that repeat themselves, found by a dictionary of basic factors.

A run is a stretch of words in which each word equals the one a period before
it, and that no neighbouring word extends. The dictionary names every factor
(stretch) of 1, 2, 4, 8, ... words, so that equal factors have equal names. In
a run, a factor as long as the period occurs again exactly one period later,
at every position up to the end. So neighbouring positions whose next equal
factor lies equally far away, no further than the factor is long, form an
arithmetic progression that spans one run and gives its period. Each period
belongs to one factor length, so every run is found once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.spans import covered, split_words
from registrar.llm.words import mix

RUNS = "array<struct<start: long, length: long, period: long>>"


def _progressions(places: np.ndarray, gaps: np.ndarray, factor: int) -> np.ndarray:
    """Runs (start, length, period) from the places whose equal factor follows after the gap."""
    new = np.ones(len(places), dtype=bool)
    new[1:] = (places[1:] != places[:-1] + 1) | (gaps[1:] != gaps[:-1])
    first = np.flatnonzero(new)
    steps = np.diff(np.append(first, len(places)))
    period = gaps[first]
    return np.stack([places[first], steps - 1 + factor + period, period])


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """All runs inside the rows of words that the bounds separate: start, length, period.

    A factor that occurs once in its row is dropped, and all longer ones around
    it, so the work shrinks with every doubling.
    """
    longest = int(np.diff(bounds).max(initial=0))
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    places, keys = np.arange(len(words)), mix(words + mix(owner + np.uint64(1)))
    found, factor = [np.zeros((3, 0), dtype=np.int64)], 1
    while len(places):
        order = np.argsort(keys, kind="stable")
        equal = keys[order[1:]] == keys[order[:-1]]
        gaps = np.zeros(len(places), dtype=np.int64)
        gaps[order[:-1][equal]] = (places[order[1:]] - places[order[:-1]])[equal]
        near = (gaps > factor // 2) & (gaps <= factor)
        runs = _progressions(places[near], gaps[near], factor)
        found.append(runs[:, runs[1] >= np.maximum(min_words, min_repeats * runs[2])])
        if factor * min_repeats >= longest:
            break
        repeated = np.append(equal, False) | np.insert(equal, 0, False)
        names = np.zeros(len(words) + factor, dtype=np.int64)
        names[places[order[repeated]]] = (1 + np.cumsum(np.insert(~equal, 0, False)))[repeated]
        places = np.flatnonzero((names[: len(words)] > 0) & (names[factor:] > 0))
        keys = names[places] * (len(words) + 1) + names[places + factor]
        factor *= 2
    runs = np.concatenate(found, axis=1)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _describe(batches: Iterator[pa.RecordBatch], min_words: int, min_repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column(1)):
            start, length, period = find_runs(words.hashes, words.bounds, min_words, min_repeats)
            repeats = covered(start + period, start + length, len(words.starts))
            offsets = np.searchsorted(start, words.bounds)
            local = start - words.bounds[np.searchsorted(words.bounds, start, side="right") - 1]
            parts = pa.StructArray.from_arrays(
                [pa.array(x) for x in (local, length, period)], names=["start", "length", "period"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(words.row, words.rows),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts),
                    words.join(~repeats),
                ],
                names=["doc_id", "runs", "collapsed"],
            )


def periodic_runs(
    docs: DataFrame,
    min_words: int = 24,
    min_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, its ``runs`` and its text ``collapsed`` to one period of each.

    A run has at least ``min_words`` words and ``min_repeats`` times its
    smallest period, which must be 3 or more; ``start`` counts words from 0. Runs
    are ordered by start, then period. ``collapsed`` keeps every word that no run covers after its
    first period, with one space between words.

    Null, empty and blank texts have no runs and an empty collapsed text. Every
    row is treated on its own, so repeated rows give repeated results and a
    null id stays. Other columns are ignored. A task holds one text at a time
    if it is long, and about ten numbers for each of its words.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more: a shorter run may hold no factor of its period twice")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(
        lambda batches: _describe(batches, min_words, min_repeats),
        f"doc_id long, runs {RUNS}, collapsed string",
    )


def strongest_run(runs: Column) -> Column:
    """The run that holds its period most often; the first of equal ones, null if there is none."""
    return F.aggregate(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best),
    )


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest run, and checksums of all runs and the collapsed text."""
    lines = F.transform(
        "runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    )
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = found.select("*", strongest_run(F.col("runs")).alias("best"))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
