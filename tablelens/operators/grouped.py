"""Numeric summaries within groups (per store, per category...).

Grouping keys are kept as stored, NULL included as its own group. Exact quartiles per
group use the histogram selection of :mod:`tablelens.operators.quantiles` over a
``(group, value)`` frequency table, so a group holding a third of all rows is spread
over many tasks instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions import expressions as X
from tablelens.functions.types import numeric_columns
from tablelens.operators.numeric import outlier_counts, quartile_table
from tablelens.operators.quantiles import QUARTILES, by_range, exact_quantiles, join_on


def _long(df: DataFrame, by: list[str], column: str) -> DataFrame:
    c = numeric_columns(df, [column], strict=True)[0]
    return df.select(*[X.col(k).alias(k) for k in by], X.present_double(c.name, c.dtype).alias("x"))


def grouped_numeric_summary(df: DataFrame, by: list[str], column: str) -> DataFrame:
    """Per group of ``by``: rows, present values, mean, exact quartiles, sample standard
    deviation and outlier share of ``column``; rounded like :func:`numeric_summary`."""
    long = _long(df, by, column)
    stats = long.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("x").alias("non_null_count"),
        F.avg("x").alias("_mean"),
        F.stddev_samp("x").alias("_std"),
    )
    freq = by_range(long.where(F.col("x").isNotNull()).groupBy(*by, "x").agg(F.count(F.lit(1)).alias("cnt")), by)
    q = quartile_table(freq, by)
    oc = outlier_counts(freq, q, by)
    out = join_on(join_on(stats, q.drop("n"), by, "left"), oc, by, "left")
    n = F.col("non_null_count")
    return out.select(
        *by,
        "row_count",
        "non_null_count",
        X.round_half_even(F.col("_mean"), 4).alias("mean"),
        X.round_half_even(F.col("q1"), 4).alias("q1"),
        X.round_half_even(F.col("median"), 4).alias("median"),
        X.round_half_even(F.col("q3"), 4).alias("q3"),
        X.round_half_even(F.col("_std"), 4).alias("stddev"),
        X.pct(F.coalesce("outlier_count", F.lit(0)), n, empty=None).alias("outlier_pct"),
    )


def grouped_quartiles(df: DataFrame, by: list[str], column: str) -> DataFrame:
    """Per group: rows, present values and quartiles of ``column``, as values that occur.

    Read from value ranges, not from a quantile sketch, whose estimates change with the way
    rows are dealt over tasks.
    """
    long = _long(df, by, column)
    counts = long.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"))
    freq = long.where(F.col("x").isNotNull()).groupBy(*by, "x").agg(F.count(F.lit(1)).alias("cnt"))
    out = join_on(counts, exact_quantiles(by_range(freq, by), by, interpolate=False), by, "left")
    return out.select(*by, "row_count", F.coalesce("n", F.lit(0).cast("bigint")).alias("non_null_count"), *QUARTILES)
