"""Quality classifier: linear support vectors over Naive Bayes features.

A text is the set of its n-grams: three-byte runs as written, and one to three words by
shape (letter case, digits, the sign at its end, and whether it repeats the one before). Each
indicator is scaled by the log-ratio of its smoothed counts in the two classes, and a linear
hinge-loss model is fitted to them by dual coordinate descent. A logistic curve through the
margins turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.sampling import bounded_sample
from tablelens.llm.words import mix, split_words, text_slices

TABLE_BITS = 14
SLICE_BYTES = 1 << 20
_KINDS = np.zeros(256, np.uint8)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 1, 2, 4, 8
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 16
#: The byte itself if it is an ASCII sign, else 0.
_SIGNS = np.where(_KINDS == 16, np.arange(256), 0).astype(np.uint64)
#: Bits of a word's shape: its kinds of characters, whether it repeats the word before, its last sign.
SHAPE_BITS = 13


class QualityModel(NamedTuple):
    """Weight of each n-gram's presence, offset, and slope and offset of the logistic curve."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For runs of texts: which n-grams (columns) each text (rows) holds."""
    size = np.uint64(64 - TABLE_BITS)
    for piece in text_slices(texts, SLICE_BYTES):
        words = split_words(piece)
        out = np.zeros((len(piece), 1 << TABLE_BITS), bool)
        if len(words.hashes):
            owner = np.repeat(np.arange(len(piece)), np.diff(words.first))
            spans = np.stack([words.begin, words.end], 1).ravel()
            shape = np.bitwise_or.reduceat(_KINDS[words.data], spans)[::2].astype(np.uint64)
            shape[1:] |= ((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])).astype(np.uint64) << np.uint64(5)
            shape |= _SIGNS[words.data[words.end - 1]] << np.uint64(6)
            run = np.zeros(len(shape), np.uint64)
            for length in range(1, 4):
                run = run[: len(shape) - length + 1] * np.uint64(1 << SHAPE_BITS) + shape[length - 1 :] + np.uint64(1)
                inside = owner[: len(run)] == owner[length - 1 :]
                out[owner[: len(run)][inside], (mix(run[inside]) >> size).astype(np.int64)] = True
                run = run[:-1] if len(run) else run
            last = words.first[1:][np.diff(words.first) > 0] - 1
            length = np.zeros(len(piece), np.int64)
            length[np.diff(words.first) > 0] = words.end[last] - words.begin[words.first[:-1][np.diff(words.first) > 0]]
            begin = np.zeros(len(piece), np.int64)
            begin[length > 0] = words.begin[words.first[:-1][length > 0]]
            eights = np.ndarray((len(words.data) - 8,), "<u8", words.data, strides=(1,))
            count = np.maximum(length - 2, 0)
            owner = np.repeat(np.arange(len(piece)), count)
            at = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
            out[owner, (mix(eights[at] & np.uint64(0xFFFFFF)) >> size).astype(np.int64)] = True
        yield out


def fit_quality_model(labelled: DataFrame, sample_rows: int = 8000, text: str = "text", label: str = "quality", id_column: str = "doc_id") -> QualityModel:
    """Learn to tell label 1 from label 0, from about ``sample_rows`` whole texts.

    Rows with a null text or label are left out. With one class only, every score is that
    class's; with no rows, every score is 0.5.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    rows = bounded_sample(rows.where("text is not null and label in (0, 1)"), F.col("id"), sample_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.flatnonzero(row).astype(np.uint16).tobytes() for piece in ngram_sets(batch["text"]) for row in piece]
            yield pa.record_batch([batch["label"], pa.array(sets, pa.binary())], ["label", "grams"])

    found = rows.select("label", "text").mapInArrow(features, "label int, grams binary").collect()
    found.sort(key=lambda row: (row["label"], bytes(row["grams"])))
    y = np.array([2 * row["label"] - 1 for row in found])
    x = [np.frombuffer(row["grams"], np.uint16).astype(np.int64) for row in found]
    if len(set(y.tolist())) < 2:
        return QualityModel(np.zeros(1 << TABLE_BITS, np.float32), 0.0, 0.0, 4.0 * y[0] if len(y) else 0.0)
    return _fit(x, y)


def _fit(x: list[np.ndarray], y: np.ndarray, cost: float = 0.1, epochs: int = 12) -> QualityModel:
    counts = np.ones((2, 1 << TABLE_BITS))
    for grams, side in zip(x, y):
        counts[int(side > 0)][grams] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    order = np.random.default_rng(7).permutation(len(y))
    held, train = (order[: len(y) // 5], order[len(y) // 5 :]) if len(y) >= 50 else (order, order)
    norm = np.array([np.sqrt((ratio[g] ** 2).sum() + 1) for g in x])
    weights, offset, alpha = np.zeros(1 << TABLE_BITS), 0.0, np.zeros(len(y))
    share = np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum()))
    for _ in range(epochs):
        for i in train:
            value = ratio[x[i]] / norm[i]
            margin = y[i] * (weights[x[i]] @ value + offset / norm[i])
            new = min(max(alpha[i] + 1 - margin, 0.0), 10 * cost * share[i])
            weights[x[i]] += (new - alpha[i]) * y[i] * value
            offset += (new - alpha[i]) * y[i] / norm[i]
            alpha[i] = new
    margins = np.array([(weights[x[i]] @ ratio[x[i]] + offset) / norm[i] for i in held])
    slope, shift = _logistic(margins, (y[held] > 0).astype(float))
    return QualityModel(np.stack([weights * ratio, ratio**2]).astype(np.float32), float(offset), slope, shift)


def _logistic(margins: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve that best gives the chance of label 1, by Newton steps."""
    good, bad = truth.sum(), len(truth) - truth.sum()
    target = np.where(truth > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    a = np.array([1.0, 0.0])
    data = np.stack([margins, np.ones(len(margins))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ a, -30, 30)))
        curve = (data * (p * (1 - p))[:, None]).T @ data + 1e-3 * np.eye(2)
        a = a - np.clip(np.linalg.solve(curve, data.T @ (p - target) + 1e-3 * a), -2, 2)
    return float(a[0]), float(a[1])


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Chance that each whole text has label 1.

    Returns all columns of ``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from a
    half up), which replace input columns of these names. Null and empty texts are scored as
    texts without any n-gram.
    """
    documents = documents.drop("score", "predicted")
    names = documents.columns
    plain = documents.toDF(*(f"c{i}" for i in range(len(names))))
    column = f"c{names.index(text)}"
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            out = [np.zeros(0)]
            for held in ngram_sets(batch[column]):
                sums = held.astype(np.float32) @ np.atleast_2d(fitted.weights).T
                norm = np.sqrt(sums[:, -1] + 1.0)
                out.append((sums[:, 0] + fitted.offset) / norm * fitted.slope + fitted.shift)
            chance = 1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance, pa.float64())], [*batch.schema.names, "score"])

    scored = plain.mapInArrow(score, plain.withColumn("score", F.lit(0.0)).schema)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).toDF(*names, "score", "predicted")
