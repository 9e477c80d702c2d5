"""Language identification from averaged subword embeddings.

Runs of two to four bytes, A to Z folded, are hashed to an embedding table. A text is the
mean of its runs' embeddings, and a linear softmax over that mean gives the language. Both
tables are fitted together by stochastic gradient descent. Since the model is linear in the
runs, scoring adds up one row of class weights for each.

A part of the sample is kept out of the descent. It sets the temperature at which scores
are true probabilities, and the score below which a text is rejected: the score that texts
in languages left out of a trial fit stay under, unless too many rightly named texts do so too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.sampling import bounded_sample
from tablelens.llm.words import text_slices

#: Language of a text that has none.
UNKNOWN = "und"
RUN_BYTES = (2, 3, 4)
TABLE_BITS = 14
WIDTH = 16
SLICE_BYTES = 1 << 20
#: Share of rightly named texts that rejection may cost.
LOST_SHARE = 0.001
#: Trial fits, each without some of the languages, that show how foreign texts score.
TRIALS = 4
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


class LanguageModel(NamedTuple):
    """Fitted model: the languages, a row of class weights for each subword, and calibration."""

    names: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Embedding rows of each text's byte runs, and how many runs each text has.

    Yields one array for each run length over all bytes; places where a run would leave its
    text hold row 2 ** TABLE_BITS, which is all zeros.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.zeros(int(bounds[-1] - bounds[0]) + 8, np.uint8)
    data[:-8] = _FOLD[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    eights = np.ndarray((len(data) - 8,), "<u8", data, strides=(1,))
    for size in RUN_BYTES:
        rows = (eights & np.uint64((1 << 8 * size) - 1)) * np.uint64(0x9E3779B97F4A7C15)
        rows = ((rows + np.uint64(size)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
        for back in range(1, size):
            at = bounds[1:] - back
            rows[at[at >= bounds[:-1]]] = 1 << TABLE_BITS
        yield rows, np.maximum(np.diff(bounds) - size + 1, 0)


def _starts(texts: pa.Array) -> np.ndarray:
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.concatenate([[0], np.cumsum(size)])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct subword rows with their shares."""
    for batch in batches:
        out: list[tuple] = []
        for texts in text_slices(batch["text"], SLICE_BYTES):
            starts = _starts(texts)
            runs = list(subwords(texts))
            for a, b in zip(starts, starts[1:]):
                counts = np.bincount(np.concatenate([rows[a:b] for rows, _ in runs]), minlength=(1 << TABLE_BITS) + 1)[:-1]
                at = np.flatnonzero(counts)
                out.append((at.astype(np.int32).tobytes(), (counts[at] / max(counts.sum(), 1)).astype(np.float32).tobytes()))
        yield pa.record_batch([batch["label"], pa.array([x[0] for x in out], pa.binary()), pa.array([x[1] for x in out], pa.binary())], ["label", "rows", "shares"])


def fit_language_model(labelled: DataFrame, sample_rows: int = 3000, text: str = "text", label: str = "lang", id_column: str = "doc_id") -> LanguageModel:
    """Learn the languages named in ``label`` from about ``sample_rows`` whole texts.

    Rows with a null text or label are left out. If none remain, the model names no language:
    every text gets ``und`` and score 0.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(label).cast("string").alias("label"))
    rows = bounded_sample(rows.where("text is not null and label is not null"), F.col("id"), sample_rows)
    found = rows.select("label", "text").mapInArrow(_features, "label string, rows binary, shares binary").collect()
    if not found:
        return LanguageModel([UNKNOWN], np.zeros(((1 << TABLE_BITS) + 1, 1), np.float32), np.zeros(1, np.float32), 1.0, 1.0)
    found.sort(key=lambda row: (row["label"], bytes(row["rows"]), bytes(row["shares"])))
    names = sorted({row["label"] for row in found})
    y = np.array([names.index(row["label"]) for row in found])
    x = [(np.frombuffer(row["rows"], np.int32), np.frombuffer(row["shares"], np.float32)) for row in found]
    return _descend(names, x, y)


def _dense(x: list, rows: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows), 1 << TABLE_BITS), np.float32)
    for i, k in enumerate(rows):
        out[i, x[k][0]] = x[k][1]
    return out


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(1, keepdims=True))
    return grown / grown.sum(1, keepdims=True)


def _descend(names: list[str], x: list, y: np.ndarray) -> LanguageModel:
    rng = np.random.default_rng(7)
    order = rng.permutation(len(y))
    held, train = (order[: len(y) // 5], order[len(y) // 5 :]) if len(y) >= 20 else (order, order)
    weights, bias = _train(x, y, train, len(names), rng)
    logits, truth = _logits(x, held, weights, bias), y[held]
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.2, 5, 33), key=loss)
    scores = _softmax(logits / temperature)
    right = scores.max(1)[scores.argmax(1) == truth]
    foreign = _foreign_scores(x, y, held, train, len(names), temperature)
    least = float(np.quantile(right, LOST_SHARE)) if len(right) else 0.0
    if len(foreign):
        least = min(least, float(np.quantile(foreign, 1 - LOST_SHARE)))
    return LanguageModel(names, weights, bias, float(temperature), least)


def _train(x: list, y: np.ndarray, train: np.ndarray, classes: int, rng: np.random.Generator, epochs: int = 12, batch: int = 32, rate: float = 40.0) -> tuple[np.ndarray, np.ndarray]:
    """Class weights of each subword, and the bias, after descent over the rows ``train``."""
    table = rng.normal(0, 0.5, (1 << TABLE_BITS, WIDTH)).astype(np.float32)
    head, bias = rng.normal(0, 0.5, (WIDTH, classes)).astype(np.float32), np.zeros(classes, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        train = rng.permutation(train)
        for k in range(0, len(train), batch):
            rows = train[k : k + batch]
            shares = _dense(x, rows)
            mean = shares @ table
            error = _softmax(mean @ head + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            to_table = shares.T @ (error @ head.T)
            head -= 0.02 * step * mean.T @ error
            bias -= 0.005 * step * error.sum(0)
            table -= step * to_table
    return np.concatenate([table @ head, np.zeros((1, classes), np.float32)]).astype(np.float32), bias


def _logits(x: list, rows: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    return np.concatenate([_dense(x, rows[k : k + 100]) @ weights[:-1] for k in range(0, len(rows), 100)]) + bias


def _foreign_scores(x: list, y: np.ndarray, held: np.ndarray, train: np.ndarray, classes: int, temperature: float) -> np.ndarray:
    """Scores of held-out texts from fits that know at least two languages, but not theirs."""
    found = [np.zeros(0)]
    turns = min(classes, TRIALS)
    for turn in range(turns):
        known = np.flatnonzero(np.arange(classes) % turns != turn)
        inside, strange = train[np.isin(y[train], known)], held[~np.isin(y[held], known)]
        if len(known) > 1 and len(inside) and len(strange):
            fitted = _train(x, np.searchsorted(known, y), inside, len(known), np.random.default_rng(7))
            found.append(_softmax(_logits(x, strange, *fitted) / temperature).max(1))
    return np.concatenate(found)


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Name the language of each whole text.

    Returns all columns of ``documents`` with ``lang_pred``, ``score`` (probability that the
    name is right) and ``accepted``, which replace input columns of these names. Texts that
    are null or have no letter get ``und``, score 0, and are not accepted; nor are texts
    whose score is under the model's least score.
    """
    documents = documents.drop("lang_pred", "score", "accepted")
    names = documents.columns
    plain = documents.toDF(*(f"c{i}" for i in range(len(names))))
    column = f"c{names.index(text)}"
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            best, sure = [np.zeros(0, np.int64)], [np.zeros(0)]
            for texts in text_slices(batch[column], SLICE_BYTES):
                starts = _starts(texts)
                total, runs = np.zeros((len(texts), len(fitted.names))), np.zeros(len(texts))
                some = np.flatnonzero(np.diff(starts))
                for rows, count in subwords(texts):
                    runs += count
                    if len(some):
                        total[some] += np.add.reduceat(fitted.weights[rows], starts[some], axis=0)
                chance = _softmax((total / np.maximum(runs, 1)[:, None] + fitted.bias) / fitted.temperature)
                best.append(chance.argmax(1))
                sure.append(chance.max(1))
            named = pa.array(fitted.names).take(pa.array(np.concatenate(best)))
            yield pa.RecordBatch.from_arrays([*batch.columns, named, pa.array(np.concatenate(sure))], [*batch.schema.names, "lang_pred", "score"])

    schema = plain.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    scored = plain.mapInArrow(score, schema)
    known = F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False)) & F.lit(model.names != [UNKNOWN])
    scored = scored.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(known, F.col("score")).otherwise(0.0)})
    return scored.withColumn("accepted", known & (F.col("score") >= model.least_score)).toDF(*names, "lang_pred", "score", "accepted")
