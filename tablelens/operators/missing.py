"""Missing-value operators: per-column counts, the ranked missing table and table completeness.

Missing means NULL, or NaN in float and double columns. Empty strings, infinities and
empty arrays or maps are present values; a struct is missing only when it is NULL.

All counts come from one scan with one partial aggregate per task: each task ships a
single row of counters, whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions import expressions as X
from tablelens.functions import labels as L
from tablelens.functions import types as ty
from tablelens.functions.types import ColumnInfo


def _counts_struct(cols: list[ColumnInfo]) -> list[Column]:
    return [F.count_if(X.is_missing(c.name, c.dtype)).alias(f"_n{c.position}") for c in cols]


def _to_long(wide: DataFrame, cols: list[ColumnInfo], keep: list[str]) -> DataFrame:
    entries = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.lit(c.position).alias("column_position"),
                F.col(f"_n{c.position}").alias("null_count"),
            )
            for c in cols
        ]
    )
    return wide.select(*keep, F.inline(entries))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, column_position, row_count, null_count, non_null_count)`` per column."""
    cols = ty.columns_of(df, columns)
    wide = df.agg(F.count(F.lit(1)).alias("row_count"), *_counts_struct(cols))
    return _to_long(wide, cols, ["row_count"]).select(
        "column_name",
        "column_position",
        "row_count",
        "null_count",
        (F.col("row_count") - F.col("null_count")).alias("non_null_count"),
    )


def missing_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Columns ranked by missing share, worst first.

    Returns ``column_name, column_position, null_count, null_pct, rank``; ``null_pct`` is
    rounded half to even to 2 places (0.0 for an empty table) and ties in it go to the
    earlier column, so ranks run from 1 without gaps.
    """
    counts = null_counts(df, columns).withColumn("null_pct", X.pct(F.col("null_count"), F.col("row_count")))
    # One row per column: the ranking window sees the table's width, not its rows.
    w = Window.orderBy(F.desc("null_pct"), F.asc("column_position"))
    return counts.select(
        "column_name",
        "column_position",
        "null_count",
        "null_pct",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def missing_overview(df: DataFrame) -> DataFrame:
    """Table completeness in one row: rows, columns, cells, missing cells, missing share."""
    cols = ty.columns_of(df)
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.col(f"_n{c.position}")
    wide = df.agg(F.count(F.lit(1)).alias("row_count"), *_counts_struct(cols))
    ncols = len(cols)
    return wide.select(
        F.col("row_count"),
        F.lit(ncols).cast("int").alias("column_count"),
        (F.col("row_count") * F.lit(ncols)).cast("bigint").alias("cell_count"),
        total.alias("null_cells"),
    ).withColumn("null_pct", X.pct(F.col("null_cells"), F.col("cell_count")))


def severity_table(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: counts, rounded missing share and its severity band."""
    counts = null_counts(df, columns).withColumn("null_pct", X.pct(F.col("null_count"), F.col("row_count")))
    return counts.withColumn("severity", L.severity(F.col("null_pct")))


def missing_by_group(df: DataFrame, group: Column, group_name: str, columns: list[str] | None = None) -> DataFrame:
    """Missing counts of every column within each value of a grouping expression.

    One partial aggregate per task and group; the shuffle carries one counter row per
    task and group, so a group holding a third of all rows costs no more than another.
    """
    cols = [c for c in ty.columns_of(df, columns)]
    wide = df.groupBy(group.alias(group_name)).agg(F.count(F.lit(1)).alias("row_count"), *_counts_struct(cols))
    long = _to_long(wide, cols, [group_name, "row_count"])
    return long.withColumn("null_pct", X.pct(F.col("null_count"), F.col("row_count"))).withColumn(
        "severity", L.severity(F.col("null_pct"))
    )
