"""Correlation of every pair of numeric columns in one pass over the table.

Each task turns its rows into matrices with an entry for each pair of columns: the number of rows
that have both values, the means over these rows, and the sums of squares and products around the
means. Two such results merge into one exactly, so a pair's rows never have to meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions import expressions as X
from tablelens.functions import types as ty

_STATE = "a int, b int, n long, mean_a double, mean_b double, sq_a double, sq_b double, prod double, varies_a array<double>, varies_b array<double>, infinite boolean"


def numeric_correlations(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of each pair of numeric columns over the rows that have both values.

    Booleans count as 0 and 1; NULL and NaN are missing. Returns ``column_a`` (the one that comes
    first in the schema), ``column_b``, ``pair_count`` and ``correlation``, rounded half to even to
    4 places. It is NULL with fewer than two rows, if a column has only one different value in
    them, or if one of the values is infinite.
    """
    cols = ty.numeric_columns(df, columns)
    wide = df.select(*[X.present_double(c.name, c.dtype).alias(f"c{i}") for i, c in enumerate(cols)])
    parts = wide.mapInArrow(_co_moments, _STATE)

    pair = Window.partitionBy("a", "b")
    n = F.sum("n").over(pair)
    # Deviations of the parts' means from the pair's mean; taken from one part's mean, they stay small.
    means = {x: F.first(f"mean_{x}").over(pair) for x in "ab"}
    parts = parts.where("n > 0").select("*", *[(F.col(f"mean_{x}") - means[x]).alias(f"d{x}") for x in "ab"], n.alias("rows"))
    parts = parts.withColumns({f"d{x}": F.col(f"d{x}") - F.sum(F.col("n") * F.col(f"d{x}")).over(pair) / F.col("rows") for x in "ab"})
    merged = parts.groupBy("a", "b").agg(
        F.sum("n").alias("pair_count"),
        F.sum(F.expr("sq_a + n * da * da")).alias("sq_a"),
        F.sum(F.expr("sq_b + n * db * db")).alias("sq_b"),
        F.sum(F.expr("prod + n * da * db")).alias("prod"),
        *[(F.min(F.col(f"varies_{x}")[0]) < F.max(F.col(f"varies_{x}")[1])).alias(f"varies_{x}") for x in "ab"],
        F.bool_or("infinite").alias("infinite"),
    )
    r = F.try_divide(F.col("prod"), F.sqrt("sq_a") * F.sqrt("sq_b"))
    r = F.when(F.col("varies_a") & F.col("varies_b") & ~F.col("infinite"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    pairs = [(cols[i].name, cols[j].name, i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    base = df.sparkSession.createDataFrame(pairs, "column_a string, column_b string, a int, b int")
    return base.join(merged, ["a", "b"], "left").orderBy("a", "b").select(
        "column_a", "column_b", F.coalesce("pair_count", F.lit(0).cast("bigint")).alias("pair_count"), X.round_half_even(r, 4).alias("correlation")
    )


def _co_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each pair of columns, over all rows of a task."""
    total = None
    for batch in batches:
        values = np.column_stack([x.to_numpy(zero_copy_only=False) for x in batch.columns]) if batch.num_columns else np.zeros((0, 0))
        state = _batch_state(values)
        total = state if total is None else _merge(total, state)
    if total is None or len(total["n"]) < 2:
        return
    a, b = np.triu_indices(len(total["n"]), 1)
    # Entry (a, b) of a matrix is about column a in the rows that also have b.
    varies = np.stack([total["low"], total["high"]], axis=2)
    columns = [
        pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total["n"][a, b].astype(np.int64)),
        total["mean"][a, b], total["mean"][b, a], total["sq"][a, b], total["sq"][b, a], total["prod"][a, b],
        pa.array(varies[a, b].tolist(), pa.list_(pa.float64())), pa.array(varies[b, a].tolist(), pa.list_(pa.float64())),
        total["infinite"][a, b] > 0,
    ]
    names = [field.split()[0] for field in _STATE.split(", ")]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)


def _batch_state(values: np.ndarray) -> dict[str, np.ndarray]:
    """Matrices of a block of rows; missing values are NaN."""
    present = ~np.isnan(values)
    endless = np.isinf(values)
    finite = np.where(present & ~endless, values, 0.0)
    # Around a value of the column itself, products keep their digits whatever the offset.
    shift = np.array([column[np.isfinite(column)][0] if np.isfinite(column).any() else 0.0 for column in values.T])
    x = np.where(present & ~endless, values - shift, 0.0)
    here = present.astype(float)
    n = here.T @ here
    count = np.maximum(n, 1)
    mean = (x.T @ here) / count
    both = [present & own[:, None] for own in present.T]
    low = np.array([np.where(rows, column[:, None], np.inf).min(axis=0, initial=np.inf) for rows, column in zip(both, finite.T)])
    high = np.array([np.where(rows, column[:, None], -np.inf).max(axis=0, initial=-np.inf) for rows, column in zip(both, finite.T)])
    infinite = endless.astype(float).T @ here
    return {
        "n": n,
        "mean": mean + shift[:, None],
        "sq": np.maximum((x * x).T @ here - count * mean * mean, 0),
        "prod": x.T @ x - count * mean * mean.T,
        "low": low,
        "high": high,
        "infinite": infinite + infinite.T,
    }


def _merge(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    n = a["n"] + b["n"]
    part = b["n"] / np.maximum(n, 1)
    apart = np.where(a["n"] > 0, b["mean"] - a["mean"], 0)
    between = a["n"] * part
    return {
        "n": n,
        "mean": np.where(a["n"] > 0, a["mean"] + apart * part, b["mean"]),
        "sq": a["sq"] + b["sq"] + between * apart * apart,
        "prod": a["prod"] + b["prod"] + between * apart * apart.T,
        "low": np.minimum(a["low"], b["low"]),
        "high": np.maximum(a["high"], b["high"]),
        "infinite": a["infinite"] + b["infinite"],
    }
