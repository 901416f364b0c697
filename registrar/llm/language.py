"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the bytes of a window, each keeps its
strongest response, and a softmax layer turns these into language
probabilities. As bytes are one-hot inputs, a filter is a table with a weight
for every byte at every offset. Training and use run in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.sampling import labelled_sample
from registrar.llm.words import utf8_buffers

WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW = 512
# Windows overlap by this much, so that no run of bytes is missed.
OVERLAP = max(WIDTHS) - 1
# Labelled texts of each language that the network is trained on at most (on average).
SAMPLE = 1500
EPOCHS, BATCH, RATE = 8, 64, 0.01
# Windows that are convolved at once.
GROUP = 32


@dataclass
class ByteNetwork:
    """Filter tables by width (offset, byte, filter), their biases, and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        n = FILTERS * len(WIDTHS)
        out = rng.normal(0, 0.2, (n, len(languages))).astype(np.float32)
        return cls(languages, tables, np.zeros(n, np.float32), out, np.zeros(len(languages), np.float32))

    def values(self) -> list[np.ndarray]:
        return [*self.tables, self.bias, self.out, self.out_bias]

    def pair_table(self) -> np.ndarray:
        """What each pair of bytes adds: to width 2, to width 3, and as the two halves of width 4."""
        two, three, four = self.tables
        halves = [(two[0], two[1]), (three[0], three[1]), (four[0], four[1]), (four[2], four[3])]
        return np.concatenate([a[:, None] + b[None] for a, b in halves], axis=2).reshape(1 << 16, -1)

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def log_probabilities(self, windows: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Log-probabilities of the languages for rows of bytes of equal length."""
        pooled = np.empty((len(windows), FILTERS * len(WIDTHS)), np.float32)
        f = FILTERS
        for a in range(0, len(windows), GROUP):
            part = windows[a : a + GROUP]
            found = pairs[part[:, :-1].astype(np.uint16) << 8 | part[:, 1:]]
            pooled[a : a + GROUP, :f] = found[:, :, :f].max(axis=1)
            three = found[:, :-1, f : 2 * f] + self.tables[1][2][part[:, 2:]]
            pooled[a : a + GROUP, f : 2 * f] = three.max(axis=1)
            four = found[:, :-2, 2 * f : 3 * f] + found[:, 2:, 3 * f :]
            pooled[a : a + GROUP, 2 * f :] = four.max(axis=1)
        return self.softmax(pooled)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 1) -> ByteNetwork:
    """Train on rows of bytes (0 fills short ones) with language numbers."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork.new(languages, rng)
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in net.values()]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for a in range(0, len(order), BATCH):
            step += 1
            rows = order[a : a + BATCH]
            part, n = windows[rows], len(rows)
            strongest, pooled = [], []
            for table in net.tables:
                width = len(table)
                total = sum(table[k][part[:, k : part.shape[1] - width + 1 + k]] for k in range(width))
                at = total.argmax(axis=1)
                strongest.append(at)
                pooled.append(np.take_along_axis(total, at[:, None], axis=1)[:, 0])
            pooled = np.concatenate(pooled, axis=1)
            error = np.exp(net.softmax(pooled))
            error[np.arange(n), labels[rows]] -= 1
            error /= n
            active = np.maximum(pooled + net.bias, 0)
            back = (error @ net.out.T) * (active > 0)
            slopes = []
            for k, (table, at) in enumerate(zip(net.tables, strongest, strict=True)):
                slope, own = np.zeros_like(table), back[:, k * FILTERS : (k + 1) * FILTERS]
                for offset in range(len(table)):
                    seen = np.take_along_axis(part, at + offset, axis=1)
                    np.add.at(slope[offset], (seen, np.arange(FILTERS)), own)
                slopes.append(slope)
            slopes += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
            for value, slope, moment in zip(net.values(), slopes, moments, strict=True):
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.99 * moment[1] + 0.01 * slope**2
                rate = RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                value -= rate * moment[0] / (np.sqrt(moment[1]) + 1e-7)
    return net


def as_window(text: bytes) -> np.ndarray:
    return np.frombuffer(text[:WINDOW].ljust(WINDOW, b"\0"), np.uint8)


def fit(docs: DataFrame, learn_from: Column) -> ByteNetwork | None:
    """Train on one window from each text of a bounded sample; None without labelled texts.

    ``learn_from`` tells which rows of ``doc_id, text, lang`` may be used.
    Every fourth window is cut short, as some texts are.
    """
    rows = docs.filter(learn_from & F.col("text").rlike(r"\p{L}"))
    room = F.greatest(F.length("text") - WINDOW, F.lit(1))
    start = (F.pmod(F.xxhash64("doc_id", F.lit("window")), room) + 1).cast("int")
    rows = labelled_sample(rows.select("doc_id", "lang", "text"), "doc_id", "lang", SAMPLE)
    found = rows.select("doc_id", "lang", F.substring("text", start, F.lit(WINDOW)).alias("text")).collect()
    if not found:
        return None
    found.sort()
    languages = sorted({r.lang for r in found})
    windows, labels = [], []
    for k, row in enumerate(found):
        text = row.text.encode()
        windows.append(as_window(text[: 24 + k % 80] if k % 4 == 0 else text))
        labels.append(languages.index(row.lang))
    return train(np.stack(windows), np.array(labels), languages)


def predict_text(data: np.ndarray, net: ByteNetwork, pairs: np.ndarray) -> np.ndarray:
    """Probabilities of the languages for a whole text, from all its windows."""
    total, weight = np.zeros(len(net.languages)), 0
    stride = WINDOW - OVERLAP
    block = stride * 1024
    for a in range(0, max(len(data) - OVERLAP, 1), block):
        part = data[a : a + block + OVERLAP]
        n = max(-(-(len(part) - OVERLAP) // stride), 1)
        padded = np.zeros(n * stride + OVERLAP, np.uint8)
        padded[: len(part)] = part
        windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::stride]
        sizes = np.minimum(len(part) - stride * np.arange(n), WINDOW)
        total += sizes @ net.log_probabilities(windows, pairs)
        weight += sizes.sum()
    mean = total / weight
    chances = np.exp(mean - mean.max())
    return chances / chances.sum()


def _predict(batches: Iterator[pa.RecordBatch], net: ByteNetwork) -> Iterator[pa.RecordBatch]:
    pairs = net.pair_table()
    for batch in batches:
        data, offsets = utf8_buffers(batch.column(2))
        found, scores = [], []
        for k, letters in enumerate(batch.column(1).to_pylist()):
            if not letters:
                found.append("und")
                scores.append(0.0)
                continue
            chances = predict_text(data[offsets[k] : offsets[k + 1]], net, pairs)
            found.append(net.languages[int(chances.argmax())])
            scores.append(float(chances.max()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
            names=["doc_id", "lang_pred", "score"],
        )


def predict(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its whole text alone.

    Texts that are null or hold no letter are ``und`` with score 0, and so are
    all texts without a network. Other columns are ignored.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"),
        "text",
    )
    if net is None:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(lambda b: _predict(b, net), "doc_id long, lang_pred string, score double")
