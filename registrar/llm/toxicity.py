"""Severity of toxic language by ordinal regression on sparse text features.

A feature is a word or the first bytes of one. Features that stand out in
labelled toxic texts get weights in a cumulative-link model: one weight per
feature, shared by all grades, and an ordered threshold for each grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.memory import returns_memory
from registrar.llm.sampling import labelled_sample
from registrar.llm.storage import stage
from registrar.llm.words import word_hashes

# Labelled texts of each kind, toxic or not, that the model is fitted on at most (on average).
SAMPLE = 2500
PREFIXES = (4, 5, 6, 7)
MAX_FEATURES = 1024
# Standard errors by which a feature must be more frequent in toxic texts.
STANDS_OUT = 4.5
GRADES = 4
PENALTY = 1e-3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(weights of the text's features - threshold k)."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, total: np.ndarray) -> np.ndarray:
        return _sigmoid(total[:, None] - self.thresholds)


def fit_ordinal(
    x: np.ndarray, grades: np.ndarray, counts: np.ndarray | None = None, steps: int = 400
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of greatest likelihood, less a penalty on large weights.

    ``counts`` says how many texts each row stands for (one by default).
    """
    n, width = x.shape
    part = np.full(n, 1 / n) if counts is None else counts / counts.sum()
    levels = GRADES - 1
    # The last values are the first threshold and the logs of the steps between thresholds.
    values = np.concatenate([np.zeros(width), [1.0], np.zeros(levels - 1)])
    moment, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[width + 1 :])
        bounds = np.concatenate([[-np.inf], values[width] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        total = x @ values[:width]
        upper, lower = _sigmoid(bounds[grades + 1] - total), _sigmoid(bounds[grades] - total)
        chance = np.maximum(upper - lower, 1e-9)
        at_upper, at_lower = part * upper * (1 - upper) / chance, part * lower * (1 - lower) / chance
        by_bound = np.bincount(grades, -at_upper, GRADES)[:levels] + np.bincount(grades, at_lower, GRADES)[1:]
        later = np.cumsum(by_bound[::-1])[::-1]
        slope = np.concatenate([x.T @ (at_upper - at_lower), later[:1], later[1:] * gaps])
        slope[:width] += PENALTY * values[:width]
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values = values - 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:width], values[width] + np.concatenate([[0], np.cumsum(np.exp(values[width + 1 :]))])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each feature stands."""
    for batch in batches:
        toxic = batch.column(0).to_pylist()
        for row, hashes, bounds in word_hashes(batch.column(1), PREFIXES):
            found = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            kind = np.repeat(toxic[row : row + len(found)], [len(f) for f in found]).astype(np.int64)
            features, at = np.unique(np.concatenate(found), return_inverse=True)
            counts = [np.bincount(at, kind == k, len(features)).astype(np.int64) for k in (1, 0)]
            arrays = [pa.array(features.view(np.int64)), *map(pa.array, counts)]
            yield pa.RecordBatch.from_arrays(arrays, names=["feature", "toxic", "other"])


def _found(
    column: pa.Array, features: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Known features in some texts: first row, rows, and of each distinct pair the row, feature, count."""
    known = np.zeros(1 << 16, dtype=bool)
    known[features >> np.uint64(48)] = True
    for row, hashes, bounds in word_hashes(column, PREFIXES):
        word, kind = np.nonzero(known[hashes >> np.uint64(48)])
        values = hashes[word, kind]
        at = np.minimum(np.searchsorted(features, values), max(len(features) - 1, 0))
        hit = features[at] == values if len(features) else np.zeros(0, bool)
        text = np.searchsorted(bounds, word[hit], side="right") - 1
        pairs, times = np.unique(text * max(len(features), 1) + at[hit], return_counts=True)
        yield row, len(bounds) - 1, *np.divmod(pairs, max(len(features), 1)), times


def _marked(batches: Iterator[pa.RecordBatch], features: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, rows, text, feature, times in _found(batch.column(1), features):
            for k in range(rows):
                own = text == k
                lists = [pa.array([x[own].tolist()], pa.list_(pa.int64())) for x in (feature, times)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row + k, 1), *lists], names=["toxic", "features", "times"]
                )


def fit(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit the model on a bounded sample of ``labels`` (``doc_id, toxic``) and their texts.

    The labels only say whether a text is toxic. Toxic texts are graded by how
    often they use features that stand out: the third with the fewest uses
    gets grade 1, the next 2, the last 3. Sampled texts count for all labelled
    ones of their kind, so the odds of toxic texts are the same at every size.
    """
    chosen = labelled_sample(
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")),
        "doc_id",
        "toxic",
        SAMPLE,
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("text is not null")
    # The sample's size is bounded; copies of a text count once.
    sample = texts.join(F.broadcast(chosen), "doc_id").groupBy("text")
    sample = sample.agg(F.first("toxic").alias("toxic"), F.sum("stands_for").alias("stands_for"))
    sample = stage(sample.select("toxic", "text", "stands_for"), "labelled")
    sizes = sample.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("stands_for").alias("labelled")).collect()
    counts = {r.toxic: r.labelled / r.n for r in sizes}
    sizes = {r.toxic: r.n for r in sizes}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.arange(1.0, GRADES) * 20)
    share = F.expr("(toxic + other) / {n}".format(n=bad + good))
    gap = F.col("toxic") / bad - F.col("other") / good
    counted = (
        sample.mapInArrow(_feature_counts, "feature long, toxic long, other long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .filter("feature <> 0 and toxic > 2")
        .withColumn("z", gap / F.sqrt(share * (1 - share) * (1 / bad + 1 / good) + F.lit(1e-12)))
        .filter(F.col("z") > STANDS_OUT)
        .orderBy(F.desc("z"), "feature")
        .limit(MAX_FEATURES)
    )
    features = np.sort(np.array([r.feature for r in counted.collect()], dtype=np.int64).view(np.uint64))
    rows = sample.mapInArrow(
        lambda batches: _marked(batches, features), "toxic int, features array<long>, times array<long>"
    ).collect()
    x, uses = np.zeros((len(rows), len(features))), np.zeros(len(rows))
    for k, row in enumerate(rows):
        x[k, row.features] = 1
        uses[k] = sum(row.times)
    toxic = np.array([r.toxic for r in rows], dtype=bool)
    cuts = np.quantile(uses[toxic], [1 / 3, 2 / 3])
    grades = np.where(toxic, 1 + np.searchsorted(cuts, uses), 0)
    return OrdinalModel(features, *fit_ordinal(x, grades, np.where(toxic, counts[1], counts[0])))


@returns_memory
def _score(batches: Iterator[pa.RecordBatch], model: OrdinalModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, rows, text, feature, _ in _found(batch.column(batch.num_columns - 1), model.features):
            total = np.bincount(text, model.weights[feature], rows) if len(text) else np.zeros(rows)
            above = model.above(total)
            arrays = [batch.column(0).slice(row, rows), pa.array(above.sum(axis=1)), pa.array(above[:, 0])]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(above[:, 0] >= 0.5)],
                names=["doc_id", "expected_severity", "toxic_probability", "toxic"],
            )


def score(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``doc_id, expected_severity`` (0 to 3), ``toxic_probability, toxic`` for every row.

    ``toxic`` says that a grade above 0 is at least as likely as not. Null and
    empty texts have no features. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(
        lambda batches: _score(batches, model),
        "doc_id long, expected_severity double, toxic_probability double, toxic boolean",
    )


@returns_memory
def _clean(batches: Iterator[pa.RecordBatch], model: OrdinalModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [p for scored in _score([batch], model) for p in scored.column("toxic").to_pylist()]
        yield pa.RecordBatch.from_arrays(batch.columns[:-1], schema=pa.schema(list(batch.schema)[:-1])).filter(
            pa.array([not toxic for toxic in keep], pa.bool_())
        )


def drop_toxic(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The rows, with all their columns, whose text is not toxic."""
    return docs.withColumn("scored text", F.col("text")).mapInArrow(
        lambda batches: _clean(batches, model), docs.schema
    )
