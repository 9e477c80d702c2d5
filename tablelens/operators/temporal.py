"""Time operators: earliest and latest time, span, distinct times and the most frequent time.

Zoned timestamps are taken at their UTC wall-clock time and dates at midnight, so the
results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions import expressions as X
from tablelens.functions import types as ty
from tablelens.operators import longform as LF
from tablelens.operators.frequency import top_from_freq
from tablelens.sources.checkpoint import reuse


def time_spans(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``column_name, non_null_count, min_time, max_time, span_micros`` per time column.

    One partial aggregate per task over the long form; no shuffle of values.
    """
    cols = ty.family_columns(df, ty.TEMPORAL, columns)
    long = LF.temporal_long(df, cols)
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("non_null_count"), F.min("t").alias("min_time"), F.max("t").alias("max_time")
    )
    out = LF.column_frame(df.sparkSession, cols).join(agg, "column_name", "left")
    return out.orderBy("column_position").select(
        "column_name",
        F.coalesce("non_null_count", F.lit(0).cast("bigint")).alias("non_null_count"),
        "min_time",
        "max_time",
        X.span_micros(F.col("min_time"), F.col("max_time")).alias("span_micros"),
    )


def temporal_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Present and distinct counts, extremes, span and most frequent time per time column.

    ``top_value`` is written ``yyyy-MM-dd HH:mm:ss.SSSSSS`` for timestamps and
    ``yyyy-MM-dd`` for dates; ties go to the earliest time.
    """
    cols = ty.family_columns(df, ty.TEMPORAL, columns)
    freq = reuse(LF.temporal_freq(df, cols))
    tops = top_from_freq(freq, [c.name for c in cols], "t")
    ext = freq.groupBy("column_name").agg(F.min("t").alias("min_time"), F.max("t").alias("max_time"))
    dates = [c.name for c in cols if isinstance(c.dtype, T.DateType)]
    out = LF.column_frame(df.sparkSession, cols).join(tops, "column_name", "left").join(ext, "column_name", "left")
    text = X.time_text(F.col("top"))
    if dates:
        text = F.when(F.col("column_name").isin(dates), X.time_text(F.col("top"), date_only=True)).otherwise(text)
    n = F.coalesce("non_null_count", F.lit(0).cast("bigint"))
    tc = F.coalesce("top_count", F.lit(0).cast("bigint"))
    return out.orderBy("column_position").select(
        "column_name",
        n.alias("non_null_count"),
        F.coalesce("distinct_count", F.lit(0).cast("bigint")).alias("distinct_count"),
        "min_time",
        "max_time",
        X.span_micros(F.col("min_time"), F.col("max_time")).alias("span_micros"),
        text.alias("top_value"),
        tc.alias("top_count"),
        X.pct(tc, n).alias("top_pct"),
    )
