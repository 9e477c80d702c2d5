"""Missing values of a table after attaching another table with a left join.

The joined rows are never built. Both sides are first reduced to one row per join key
(row count and missing counts per column), then the reduced sides are joined. For a key
with ``c`` left rows and ``m`` matching right rows the join would hold ``c * m`` rows
(``c`` when nothing matches, with every right column missing), so

    left column missing  = sum(left missing for the key * max(m, 1))
    right column missing = sum(c * right missing for the key), or c when unmatched.

A key held by a third of the left rows is one reduced row, so the hot key never lands
in one task, and the reduced right side is only as large as its number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions import expressions as X
from tablelens.functions import types as ty


def _reduced(df: DataFrame, key: str, cols: list[ty.ColumnInfo], count: str, prefix: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(count)]
    aggs += [F.count_if(X.is_missing(c.name, c.dtype)).alias(f"{prefix}{i}") for i, c in enumerate(cols)]
    return df.groupBy(X.col(key).alias("_key")).agg(*aggs)


def missing_after_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    right_key: str | None = None,
    left_columns: list[str] | None = None,
    right_columns: list[str] | None = None,
) -> DataFrame:
    """Missing cells per column of ``left LEFT JOIN right ON left.key = right.right_key``.

    Returns ``side, column_name, column_position, joined_rows, null_count`` for the
    requested left columns (all by default, key included) and right columns (all but
    the right key by default), in that order. A NULL key matches nothing.
    """
    right_key = right_key or key
    lcols = ty.columns_of(left, left_columns)
    rcols = ty.columns_of(right, right_columns if right_columns is not None else [c for c in right.columns if c != right_key])
    lred = _reduced(left, key, lcols, "_c", "_l")
    rred = _reduced(right, right_key, rcols, "_m", "_r")
    joined = lred.join(rred, lred["_key"].eqNullSafe(rred["_key"]) & lred["_key"].isNotNull(), "left")
    mult = F.coalesce(F.col("_m"), F.lit(1).cast("bigint"))
    aggs = [F.sum(F.col("_c") * mult).alias("joined_rows")]
    aggs += [F.sum(F.col(f"_l{i}") * mult).alias(f"_L{i}") for i in range(len(lcols))]
    aggs += [
        F.sum(F.when(F.col("_m").isNull(), F.col("_c")).otherwise(F.col("_c") * F.col(f"_r{i}"))).alias(f"_R{i}")
        for i in range(len(rcols))
    ]
    totals = joined.agg(*aggs)
    entries = [
        F.struct(F.lit("left").alias("side"), F.lit(c.name).alias("column_name"), F.lit(i).alias("column_position"),
                 F.coalesce(F.col(f"_L{i}"), F.lit(0).cast("bigint")).alias("null_count"))
        for i, c in enumerate(lcols)
    ]
    entries += [
        F.struct(F.lit("right").alias("side"), F.lit(c.name).alias("column_name"), F.lit(len(lcols) + i).alias("column_position"),
                 F.coalesce(F.col(f"_R{i}"), F.lit(0).cast("bigint")).alias("null_count"))
        for i, c in enumerate(rcols)
    ]
    return totals.select(F.coalesce("joined_rows", F.lit(0).cast("bigint")).alias("joined_rows"), F.inline(F.array(*entries)))
