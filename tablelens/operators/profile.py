"""Whole-table profile: one row per column with every statistic that applies to its type.

The plan keeps the number of input scans independent of the table's width:

* one aggregate scan for counts, missing cells, discreteness and the ordinal test;
* one scan per type family that builds its frequency table, materialised once and then
  read by quartiles, outliers, modes, distinct counts and top values;
* one aggregate scan over the numeric long form for moments.

Every per-column result is one row per column, so assembling them is a join of tables
as small as the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions import expressions as X
from tablelens.functions import labels as L
from tablelens.functions import types as ty
from tablelens.operators import classify as C
from tablelens.operators import longform as LF
from tablelens.operators import numeric as N
from tablelens.operators.frequency import distinct_counts, top_from_freq, top_texts
from tablelens.sources.checkpoint import reuse

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("column_position", T.IntegerType()),
        T.StructField("storage_type", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("non_null_count", T.LongType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("null_pct", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("distinct_count", T.LongType()),
        T.StructField("variable_type", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("modes", T.ArrayType(T.DoubleType())),
        T.StructField("mode_count", T.LongType()),
        T.StructField("mode_frequency", T.LongType()),
        T.StructField("modality", T.StringType()),
        T.StructField("value_range", T.DoubleType()),
        T.StructField("iqr", T.DoubleType()),
        T.StructField("variance", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
        T.StructField("lower_fence", T.DoubleType()),
        T.StructField("upper_fence", T.DoubleType()),
        T.StructField("outlier_pct", T.DoubleType()),
        T.StructField("skewness", T.DoubleType()),
        T.StructField("skew_class", T.StringType()),
        T.StructField("kurtosis", T.DoubleType()),
        T.StructField("kurtosis_class", T.StringType()),
        T.StructField("mode_value", T.StringType()),
        T.StructField("top_value", T.StringType()),
        T.StructField("top_count", T.LongType()),
        T.StructField("top_pct", T.DoubleType()),
        T.StructField("min_time", T.TimestampNTZType()),
        T.StructField("max_time", T.TimestampNTZType()),
        T.StructField("span_micros", T.LongType()),
    ]
)

NUMERIC_FIELDS = [
    "min_value", "q1", "median", "mean", "q3", "max_value", "modes", "mode_count", "mode_frequency",
    "modality", "value_range", "iqr", "variance", "stddev", "lower_fence", "upper_fence",
    "outlier_pct", "skewness", "skew_class", "kurtosis", "kurtosis_class",
]


def _numeric_part(df: DataFrame, cols: list[ty.ColumnInfo]) -> DataFrame:
    summary = N.summary_from_parts(df, cols)
    return summary.select(
        "column_name",
        "distinct_count",
        *[c for c in NUMERIC_FIELDS if c != "modality"],
        L.modality(F.col("mode_count")).alias("modality"),
    )


def _categorical_part(df: DataFrame, cols: list[ty.ColumnInfo]) -> DataFrame:
    return top_texts(df, cols).select(
        "column_name",
        "distinct_count",
        F.col("top").alias("mode_value"),
        F.col("top").alias("top_value"),
        "top_count",
    )


def _temporal_part(df: DataFrame, cols: list[ty.ColumnInfo]) -> DataFrame:
    freq = reuse(LF.temporal_freq(df, cols))
    tops = top_from_freq(freq, [c.name for c in cols], "t")
    ext = freq.groupBy("column_name").agg(F.min("t").alias("min_time"), F.max("t").alias("max_time"))
    dates = [c.name for c in cols if isinstance(c.dtype, T.DateType)]
    text = X.time_text(F.col("top"))
    if dates:
        text = F.when(F.col("column_name").isin(dates), X.time_text(F.col("top"), date_only=True)).otherwise(text)
    return tops.join(ext, "column_name").select(
        "column_name",
        "distinct_count",
        text.alias("mode_value"),
        text.alias("top_value"),
        "top_count",
        "min_time",
        "max_time",
        X.span_micros(F.col("min_time"), F.col("max_time")).alias("span_micros"),
    )


def profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Profile of every column (or of ``columns``), one row each in schema order.

    Fields that do not apply to a column's type are NULL. Counts and the missing share
    cover all rows; statistics cover present values (NULL and NaN excluded).
    """
    cols = ty.columns_of(df, columns)
    facts = C.column_facts(df, [c.name for c in cols]).withColumn("variable_type", C.variable_type_expr())
    parts = []
    num = [c for c in cols if c.family == ty.NUMERIC]
    cat = [c for c in cols if c.family == ty.CATEGORICAL]
    tmp = [c for c in cols if c.family == ty.TEMPORAL]
    if num:
        parts.append(_numeric_part(df, num))
    if cat:
        parts.append(_categorical_part(df, cat))
    if tmp:
        parts.append(_temporal_part(df, tmp))
    out = facts
    if parts:
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p, allowMissingColumns=True)
        out = facts.join(merged, "column_name", "left")
    null_pct = X.pct(F.col("null_count"), F.col("row_count"))
    fam = F.col("type_family")
    fills = {
        "null_pct": null_pct,
        "severity": L.severity(null_pct),
        "distinct_count": F.when(fam == ty.UNSUPPORTED, F.lit(None).cast("bigint")).otherwise(
            F.coalesce(F.col("distinct_count") if "distinct_count" in out.columns else F.lit(None), F.lit(0).cast("bigint"))
        ),
    }
    if "top_count" in out.columns:
        tc = F.when(fam.isin(ty.CATEGORICAL, ty.TEMPORAL), F.coalesce("top_count", F.lit(0).cast("bigint")))
        fills["top_count"] = tc
        fills["top_pct"] = F.when(tc.isNotNull(), X.pct(tc, F.col("non_null_count")))
    if "mode_count" in out.columns:
        fills["mode_count"] = F.when(fam == ty.NUMERIC, F.coalesce("mode_count", F.lit(0).cast("bigint")))
        fills["mode_frequency"] = F.when(fam == ty.NUMERIC, F.coalesce("mode_frequency", F.lit(0).cast("bigint")))
    out = out.withColumns(fills)
    select = []
    for field in PROFILE_SCHEMA.fields:
        if field.name in out.columns:
            select.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            select.append(F.lit(None).cast(field.dataType).alias(field.name))
    return out.orderBy("column_position").select(*select)


def column_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows, present, missing, rounded missing share and exact distinct values per column."""
    facts = C.column_facts(df, columns)
    distinct = distinct_counts(df, columns).select("column_name", "distinct_count")
    out = facts.join(distinct, "column_name", "left")
    return out.orderBy("column_position").select(
        "column_name",
        "column_position",
        "row_count",
        "non_null_count",
        "null_count",
        X.pct(F.col("null_count"), F.col("row_count")).alias("null_pct"),
        "distinct_count",
    )
