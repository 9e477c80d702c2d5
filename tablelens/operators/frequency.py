"""Frequency operators: value counts, distinct values and counts, top values.

All are read off frequency tables, one row per (column, distinct present value), built
by one shuffle with map-side partial counting. A value held by a third of all rows is
one row after the map side, so hot values cost nothing extra. Per-column results
(distinct count, top value) are plain aggregates over the frequency table, never
windows over a whole column or sorts. Long texts are counted by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions import expressions as X
from tablelens.functions import types as ty
from tablelens.functions.types import ColumnInfo
from tablelens.operators import longform as LF


def _text_cols(df: DataFrame, columns: list[str] | None) -> list[ColumnInfo]:
    cols = ty.columns_of(df, columns)
    return [c for c in cols if c.family == ty.CATEGORICAL]


def value_counts(df: DataFrame, columns: list[str] | None = None, with_rank: bool = False) -> DataFrame:
    """Each present value of the categorical columns with its count and share.

    ``value_pct`` is 100 * count / present values of the column, rounded half to even
    to 2 places. With ``with_rank``, values are ranked within their column by count
    descending, ties by value in code point order. Ranking orders a column's distinct
    values in one task, so use it for categorical columns, not for keys.
    """
    cols = _text_cols(df, columns)
    freq = LF.categorical_freq(df, cols)
    totals = freq.groupBy("column_name").agg(F.sum("cnt").alias("_present"))
    out = freq.join(F.broadcast(totals), "column_name").select(
        "column_name",
        "value",
        F.col("cnt").alias("value_count"),
        X.pct(F.col("cnt"), F.col("_present")).alias("value_pct"),
    )
    if with_rank:
        w = Window.partitionBy("column_name").orderBy(F.desc("value_count"), F.asc("value"))
        out = out.withColumn("rank", F.row_number().over(w).cast("int"))
    return out


def distinct_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, value)`` once for each different present value of categorical columns."""
    cols = _text_cols(df, columns)
    return LF.categorical_long(df, cols).select("column_name", "value").distinct()


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact number of different present values per column.

    Text compares exactly, -0.0 equals 0.0, integers are compared as integers, decimals
    by value and times as instants. Array, map and struct columns get NULL.
    """
    cols = ty.columns_of(df, columns)
    parts = []
    num = [c for c in cols if c.family == ty.NUMERIC]
    cat = [c for c in cols if c.family == ty.CATEGORICAL]
    tmp = [c for c in cols if c.family == ty.TEMPORAL]
    if num:
        parts.append(LF.numeric_freq(df, num).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    if cat:
        parts.append(LF.text_freq(df, cat).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    if tmp:
        parts.append(LF.temporal_freq(df, tmp).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    base = LF.column_frame(df.sparkSession, cols)
    if parts:
        counts = parts[0]
        for p in parts[1:]:
            counts = counts.unionByName(p)
        out = base.join(counts, "column_name", "left")
    else:
        out = base.withColumn("distinct_count", F.lit(None).cast("bigint"))
    dc = F.when(F.col("type_family") == ty.UNSUPPORTED, F.lit(None).cast("bigint")).otherwise(
        F.coalesce("distinct_count", F.lit(0).cast("bigint"))
    )
    return out.select("column_name", "column_position", dc.alias("distinct_count")).orderBy("column_position")


def top_from_freq(freq: DataFrame, names: list[str], *value: str) -> DataFrame:
    """Per column in ``names``: the first ``value`` in order among those held by most rows, with
    its count, the present total and the number of distinct values.

    ``freq`` has a row with ``column_name`` and ``cnt`` for each distinct value; further ``value``
    expressions break ties and are returned as ``top1`` and so on. All columns share one aggregate
    without grouping keys, so that no row is sorted or shuffled: a task ships one row.
    """
    # Written as SQL text: a wide table would need thousands of calls to build these columns.
    best = ", ".join(["-cnt AS neg", *[f"{v} AS top{k or ''}" for k, v in enumerate(value)]])
    numbered = freq.select(F.array_position(F.lit(names), F.col("column_name")).alias("c"), "cnt", F.expr(f"struct({best})").alias("best"))
    aggs = [
        F.expr(f"struct(min(best) FILTER (WHERE c = {i}) AS best, sum(cnt) FILTER (WHERE c = {i}) AS n, count(*) FILTER (WHERE c = {i}) AS d)").alias(f"c{i}")
        for i in range(1, len(names) + 1)
    ]
    rows = F.posexplode(F.array(*[f"c{i}" for i in range(1, len(names) + 1)])).alias("i", "c")
    tops = numbered.agg(*aggs).select(rows).where("c.d > 0")
    name = F.element_at(F.lit(names), F.col("i") + 1)
    return tops.select(
        name.alias("column_name"),
        *[f"c.best.top{k or ''}" for k in range(len(value))],
        (-F.col("c.best.neg")).alias("top_count"),
        F.col("c.n").alias("non_null_count"),
        F.col("c.d").alias("distinct_count"),
    )


def top_texts(df: DataFrame, cols: list[ColumnInfo]) -> DataFrame:
    """Most frequent value of each text column, as :func:`top_from_freq`; none for empty columns.

    Values are counted by their heads and digests. Only for a winner too long to be its own head
    is the table read again, for the rows that begin like it: the smallest of its texts that
    occur as often is the top value.
    """
    tops = top_from_freq(LF.text_freq(df, cols), [c.name for c in cols], "head", "digest IS NOT NULL")
    # One row for each column of the table.
    cut = F.broadcast(tops.where("top1").select("column_name", F.col("top").alias("head"), "top_count"))
    value = F.col("value")
    alike = LF.categorical_long(df, cols).where(F.octet_length(value) > LF.HEAD).join(cut, "column_name").where(value.startswith(F.col("head")))
    texts = alike.groupBy("column_name", "top_count", F.sha2(value, 256)).agg(F.count(F.lit(1)).alias("cnt"), F.first("value").alias("value"))
    whole = texts.where("cnt = top_count").groupBy("column_name").agg(F.min("value").alias("whole"))
    return tops.join(F.broadcast(whole), "column_name", "left").select(
        "column_name", F.when(F.col("top1"), F.col("whole")).otherwise(F.col("top")).alias("top"), "top_count", "non_null_count", "distinct_count"
    )


def top_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Most frequent value of each text and time column, with its count and share.

    Strings are returned unchanged; timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` (zoned
    ones at UTC) and dates as ``yyyy-MM-dd``. Ties go to the smallest value. A column
    with no present value has ``top_value`` NULL, count 0 and share 0.0.
    """
    cols = [c for c in ty.columns_of(df, columns) if c.family in (ty.CATEGORICAL, ty.TEMPORAL)]
    base = LF.column_frame(df.sparkSession, cols)
    parts = []
    cat = [c for c in cols if c.family == ty.CATEGORICAL]
    tmp = [c for c in cols if c.family == ty.TEMPORAL]
    if cat:
        parts.append(top_texts(df, cat))
    if tmp:
        dates = [c.name for c in tmp if isinstance(c.dtype, T.DateType)]
        t = top_from_freq(LF.temporal_freq(df, tmp), [c.name for c in tmp], "t")
        text = F.when(F.col("column_name").isin(dates), X.time_text(F.col("top"), date_only=True)).otherwise(
            X.time_text(F.col("top"))
        ) if dates else X.time_text(F.col("top"))
        parts.append(t.withColumn("top", text))
    if not parts:
        return base.select("column_name").limit(0).select(
            "column_name",
            F.lit(None).cast("string").alias("top_value"),
            F.lit(0).cast("bigint").alias("top_count"),
            F.lit(0.0).alias("top_pct"),
            F.lit(0).cast("bigint").alias("non_null_count"),
            F.lit(0).cast("bigint").alias("distinct_count"),
        )
    tops = parts[0]
    for p in parts[1:]:
        tops = tops.unionByName(p)
    out = base.join(tops, "column_name", "left")
    n = F.coalesce("non_null_count", F.lit(0).cast("bigint"))
    tc = F.coalesce("top_count", F.lit(0).cast("bigint"))
    return out.orderBy("column_position").select(
        "column_name",
        F.col("top").alias("top_value"),
        tc.alias("top_count"),
        X.pct(tc, n).alias("top_pct"),
        n.alias("non_null_count"),
        F.coalesce("distinct_count", F.lit(0).cast("bigint")).alias("distinct_count"),
    )
