"""Samples of a bounded number of rows, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Hashes that are ranked for each row to be drawn.
SPARE = 2.0


def bounded_sample(rows: DataFrame, key: Column, count: int) -> DataFrame:
    """About ``count`` rows, or all if fewer: those with the least hash of ``key``.

    The row count gives a limit that the hashes of about ``SPARE * count`` rows are under. Only
    these are ranked, so what one task gets doesn't grow with the table or its number of tasks.
    The same rows are drawn on every run. Rows that tie with the last one are all kept. If
    so many rows share their key that fewer are under the limit, those under it are the sample
    unless there are none; then all hashes are ranked, each once.
    """
    mark = F.xxhash64(key, F.lit("sample"))
    total = rows.count()
    if total <= count:
        return rows
    share = SPARE * count / total + 20 / total
    limit = int(-(2**63) + min(share, 1.0) * (2**64 - 1))
    marks = rows.select(mark.alias("mark"))
    least = lambda found: found.orderBy("mark").limit(count).agg(F.max("mark")).first()[0]
    last = least(marks.where(F.col("mark") <= F.lit(min(limit, 2**63 - 1))))
    return rows.where(mark <= F.lit(last if last is not None else least(marks.distinct())))
