"""Exact interpolated quantiles that scale past one task's memory.

Spark's ``percentile`` is exact but keeps every distinct value of a group in a single
aggregation buffer, so one continuous column of a very large table lands in one task.
Here a frequency table ``(keys..., x, cnt)`` is dealt over tasks by value range
(:func:`by_range`), so a group with many distinct values spans many ranges:

1. One aggregate gives each group's totals per range. A running total over these few
   rows tells how many values of the group lie before each range.
2. Within each range the values are put in order, and each target rank is read off in the
   range that holds it.

No task orders more than one range of values, and every join and window on the table has
the range in its key, so a group that holds most of the values is never one task. The plan
is the same for every size.

The quantile at probability p follows linear interpolation at zero-based position
``h = (n - 1) p``: ``x[floor h] + (h - floor h) * (x[ceil h] - x[floor h])``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablelens.sources.checkpoint import reuse

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

#: Column that numbers the value ranges of a table made by :func:`by_range`.
RANGE = "range_id"


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL, keeping one copy of each key."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_on needs at least one key")
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    joined = lt.join(rt, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    rest = [c for c in right.columns if c not in keys]
    return joined.select(*[F.col(f"_l.{c}") for c in left.columns], *[F.col(f"_r.{c}") for c in rest])


def by_range(freq: DataFrame, keys: Sequence[str], x: str = "x") -> DataFrame:
    """Materialise a frequency table in ranges of ``(keys, x)``, numbered in ``range_id``."""
    return reuse(freq.repartitionByRange(*keys, x).withColumn(RANGE, F.spark_partition_id()))


def up_to_here(keys: Sequence[str], order: str) -> WindowSpec:
    """A group's rows from its first in ``order`` to the current one."""
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rank_columns(n: Column, probs: Mapping[str, float], interpolate: bool = True) -> dict[str, Column]:
    """Zero-based ranks around each quantile of ``n`` values, and the way between them.

    Without ``interpolate`` both are the least rank with a share p of values up to it.
    """
    out = {}
    for name, p in probs.items():
        h = (n - 1).cast("double") * F.lit(float(p))
        if not interpolate:
            h = F.greatest(F.ceil(n * F.lit(float(p))) - 1, F.lit(0)).cast("double")
        out |= {
            f"_lo_{name}": F.floor(h).cast("bigint"),
            f"_hi_{name}": F.ceil(h).cast("bigint"),
            f"_fr_{name}": h - F.floor(h),
        }
    return out


def values_at_ranks(x: str, weight: str, probs: Mapping[str, float]) -> list[Column]:
    """Aggregates that pick the value at each rank, given ``_end``, the running total of ``weight``."""
    picked = []
    for name in probs:
        for side in ("lo", "hi"):
            rank = F.col(f"_{side}_{name}")
            held = (F.col("_end") - F.col(weight) <= rank) & (rank < F.col("_end"))
            picked.append(F.max(F.when(held, F.col(x))).alias(f"_v_{side}_{name}"))
        picked.append(F.max(f"_fr_{name}").alias(f"_fr_{name}"))
    return picked


def interpolated(name: str) -> Column:
    """The quantile between the two values picked for it; NULL where it is undefined."""
    lo, hi = F.col(f"_v_lo_{name}"), F.col(f"_v_hi_{name}")
    q = F.when(F.col(f"_fr_{name}") == 0, lo).otherwise(lo + F.col(f"_fr_{name}") * (hi - lo))
    return F.when(~F.isnan(q), q)


def exact_quantiles(
    freq: DataFrame,
    keys: Sequence[str],
    x: str = "x",
    weight: str = "cnt",
    probs: Mapping[str, float] = QUARTILES,
    interpolate: bool = True,
) -> DataFrame:
    """Exact quantiles per group of a table made by :func:`by_range`.

    ``freq`` holds one row per group and distinct value, with ``x`` a non-NaN double
    (infinities allowed) and ``weight`` its positive row count. Returns one row per
    group with ``n`` (the summed weight) and one double column per name in ``probs``.
    Quantiles are linear between two values or, without ``interpolate``, values that occur.
    """
    keys = list(keys)
    spread = [*keys, RANGE]
    base = freq.select(*spread, F.col(x).alias("_x"), F.col(weight).cast("bigint").alias("_w"))
    ranges = base.groupBy(*spread).agg(F.sum("_w").alias("_c"), F.min("_x").alias("_least"))
    ranges = ranges.select(
        *spread,
        (F.sum("_c").over(up_to_here(keys, "_least")) - F.col("_c")).alias("_before"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("n"),
    ).withColumns(rank_columns(F.col("n"), probs, interpolate))
    # Rows are put in order before the ranks, several columns for each quantile, are joined to them.
    ordered = base.withColumn("_end", F.sum("_w").over(up_to_here(spread, "_x")))
    placed = join_on(ordered, ranges, spread).withColumn("_end", F.col("_before") + F.col("_end"))
    found = placed.groupBy(*keys).agg(F.max("n").alias("n"), *values_at_ranks("_x", "_w", probs))
    return found.select(*keys, "n", *[interpolated(name).alias(name) for name in probs])


def approx_quantiles(
    long: DataFrame,
    keys: Sequence[str],
    x: str = "x",
    probs: Mapping[str, float] = QUARTILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Quantile estimates per group from Spark's mergeable quantile sketch.

    With ``accuracy`` a, each estimate is within n / a of the exact quantile in rank;
    the default keeps it within 0.01% of the rank, far inside a 1% tolerance. Memory
    per group is bounded by the sketch size, not by the data.
    """
    keys = list(keys)
    names = list(probs)
    est = F.percentile_approx(F.col(x), [float(probs[n]) for n in names], accuracy)
    agg = long.groupBy(*keys).agg(F.count(F.col(x)).alias("n"), est.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
