"""Running profiles over a stream of table files.

Each job reads a table folder as a file stream, keeps its state in Spark's checkpointed
state store (or in ``batch_id`` partitions its sink overwrites), and returns the current
result table. After all files the result equals the batch operator over the whole
table, whatever the split into batches, and a restart neither skips nor repeats files.

State per job:

* counts, missing cells, type facts, moments, time extremes, per-day counts: one
  aggregation buffer per column (or per day), emitted in complete mode;
* top values: one count per distinct value, emitted in update mode; the sink keeps only each
  column's leader;
* exact distinct counts and quartiles: the counts of each batch's values, in files that are
  merged as they grow in number (:mod:`tablelens.streaming.generations`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions import expressions as X
from tablelens.functions import labels as L
from tablelens.functions import types as ty
from tablelens.operators import classify as C
from tablelens.operators import longform as LF
from tablelens.operators import numeric as N
from tablelens.operators.quantiles import by_range
from tablelens.streaming.generations import CountGenerations
from tablelens.streaming.source import (
    overwrite_table,
    read_once,
    read_or_empty,
    run_available,
    stream_table,
    write_batch_partition,
)


def _schema_cols(spark: SparkSession, path: str, columns: list[str] | None = None) -> list[ty.ColumnInfo]:
    return ty.columns_of(spark.read.parquet(path), columns)


def _long_entries(cols: list[ty.ColumnInfo], prefix: str) -> F.Column:
    return F.array(
        *[
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.lit(c.position).cast("int").alias("column_position"),
                F.col(f"{prefix}{c.position}").alias("null_count"),
            )
            for c in cols
        ]
    )


def running_missing_values(spark: SparkSession, path: str, state: str, max_files: int | None = None) -> DataFrame:
    """Running missing counts per column: ``column_name, column_position, row_count, null_count, null_pct``."""
    cols = _schema_cols(spark, path)
    stream = stream_table(spark, path, max_files)
    agg = stream.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(X.is_missing(c.name, c.dtype)).alias(f"_n{c.position}") for c in cols],
    )
    result = f"{state}/result"

    def sink(batch: DataFrame, batch_id: int) -> None:
        long = batch.select("row_count", F.inline(_long_entries(cols, "_n")))
        out = long.select(
            "column_name", "column_position", "row_count", "null_count",
            X.pct(F.col("null_count"), F.col("row_count")).alias("null_pct"),
        )
        out.write.mode("overwrite").parquet(result)

    run_available(agg, sink, f"{state}/checkpoint", "complete")
    empty = spark.createDataFrame(
        [(c.name, c.position, 0, 0, 0.0) for c in cols],
        "column_name string, column_position int, row_count bigint, null_count bigint, null_pct double",
    )
    out = read_or_empty(spark, result, "column_name string, column_position int, row_count bigint, null_count bigint, null_pct double")
    return out if out.take(1) else empty


def _scalar_text_key(c: ty.ColumnInfo) -> F.Column:
    """An exact text key for a scalar value (numbers by exact key, times as UTC wall clock)."""
    if c.family == ty.NUMERIC:
        ikey, dkey, skey = X.exact_key(c.name, c.dtype)
        return F.coalesce(ikey.cast("string"), dkey.cast("string"), skey)
    if c.family == ty.TEMPORAL:
        return X.utc_wall_clock(c.name, c.dtype).cast("string")
    return X.categorical_text(c.name, c.dtype)


def running_column_counts(spark: SparkSession, path: str, state: str, max_files: int | None = None) -> DataFrame:
    """Running present counts and exact distinct counts per scalar column.

    Both come from one stream, so they always cover the same files. Each batch stores how often
    each value occurs in it; long texts are stored as digests.
    """
    cols = [c for c in _schema_cols(spark, path) if c.family != ty.UNSUPPORTED]
    counts = CountGenerations(spark, f"{state}/values", "column_name string, head string, digest binary, cnt bigint")
    values = {c.name: _scalar_text_key(c) for c in cols}

    def sink(batch: DataFrame, batch_id: int) -> None:
        long = LF.unpivot_values(batch, values, T.StringType()).where(F.col("v").isNotNull())
        keyed = long.select("column_name", *LF.text_key(F.col("v")))
        counts.add(keyed.groupBy("column_name", "head", "digest").agg(F.count(F.lit(1)).alias("cnt")), batch_id)

    run_available(stream_table(spark, path, max_files), sink, f"{state}/checkpoint")
    found = counts.read().groupBy("column_name").agg(F.sum("cnt").alias("present"), F.count(F.lit(1)).alias("distinct"))
    none = F.lit(0).cast("bigint")
    return LF.column_frame(spark, cols).join(found, "column_name", "left").orderBy("column_position").select(
        "column_name", F.coalesce("present", none).alias("non_null_count"), F.coalesce("distinct", none).alias("distinct_count")
    )


def _numeric_long(rows: DataFrame, cols: list[ty.ColumnInfo]) -> DataFrame:
    values = {c.name: X.present_double(c.name, c.dtype) for c in cols}
    return LF.unpivot_values(rows, values, T.DoubleType()).select("column_name", F.col("v").alias("x")).where(F.col("x").isNotNull())


def running_numeric_moments(
    spark: SparkSession, path: str, state: str, columns: list[str], max_files: int | None = None
) -> DataFrame:
    """Running count, mean, variance, deviation and bias-corrected shape per numeric column."""
    cols = ty.numeric_columns(spark.read.parquet(path), columns, strict=True)
    agg = N.moments_from_long(_numeric_long(stream_table(spark, path, max_files), cols), ["column_name"])
    result = f"{state}/result"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "column_name",
            "non_null_count",
            X.round_half_even(F.col("_mean"), 4).alias("mean"),
            X.round_half_even(F.col("_var"), 4).alias("variance"),
            X.round_half_even(F.col("_std"), 4).alias("stddev"),
            X.round_half_even(F.col("_skew"), 4).alias("skewness"),
            X.round_half_even(F.col("_kurt"), 4).alias("kurtosis"),
        ).write.mode("overwrite").parquet(result)

    run_available(agg, sink, f"{state}/checkpoint", "complete")
    schema = (
        "column_name string, non_null_count bigint, mean double, variance double, stddev double, "
        "skewness double, kurtosis double"
    )
    base = spark.createDataFrame([(c,) for c in columns], "column_name string")
    out = base.join(read_or_empty(spark, result, schema), "column_name", "left")
    return out.withColumn("non_null_count", F.coalesce("non_null_count", F.lit(0).cast("bigint")))


def running_value_counts(
    spark: SparkSession, path: str, state: str, columns: list[str], max_files: int | None = None
) -> DataFrame:
    """Running frequency table of categorical columns with each value's share."""
    cols = [c for c in _schema_cols(spark, path, columns) if c.family == ty.CATEGORICAL]
    freq = LF.categorical_long(stream_table(spark, path, max_files), cols).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("value_count")
    )
    result = f"{state}/result"

    @read_once
    def sink(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("column_name").agg(F.sum("value_count").alias("_n"))
        batch.join(F.broadcast(totals), "column_name").select(
            "column_name", "value", "value_count", X.pct(F.col("value_count"), F.col("_n")).alias("value_pct")
        ).write.mode("overwrite").parquet(result)

    run_available(freq, sink, f"{state}/checkpoint", "complete")
    return read_or_empty(spark, result, "column_name string, value string, value_count bigint, value_pct double")


def running_top_values(
    spark: SparkSession, path: str, state: str, columns: list[str] | None = None, max_files: int | None = None
) -> DataFrame:
    """Running most frequent value of string columns, exact.

    The state store keeps one count per distinct value and one present-count row per
    column; update mode emits only what changed. Counts never fall, so a column's new
    leader is either its previous leader or one of the values updated in the batch: the
    sink keeps a one-row-per-column leader table, versioned by batch.
    """
    cols = [c for c in _schema_cols(spark, path, columns) if ty.is_string(c.dtype)]
    long = LF.categorical_long(stream_table(spark, path, max_files), cols)
    tagged = long.select(
        "column_name",
        F.explode(
            F.array(
                F.struct(F.lit(False).alias("total"), F.col("value").alias("value")),
                F.struct(F.lit(True).alias("total"), F.lit(None).cast("string").alias("value")),
            )
        ).alias("k"),
    ).select("column_name", "k.total", "k.value")
    freq = tagged.groupBy("column_name", "total", "value").agg(F.count(F.lit(1)).alias("cnt"))
    leaders_path = f"{state}/leaders"
    schema = "column_name string, top_value string, top_count bigint, non_null_count bigint, batch_id bigint"

    @read_once
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        prev = read_or_empty(spark_, leaders_path, schema).where(F.col("batch_id") < batch_id)
        latest = prev.groupBy("column_name").agg(F.max("batch_id").alias("batch_id"))
        prev = prev.join(latest, ["column_name", "batch_id"]).drop("batch_id")
        totals = batch.where(F.col("total")).select("column_name", F.col("cnt").alias("_n_new"))
        values = batch.where(~F.col("total")).select("column_name", F.col("value").alias("v"), F.col("cnt").alias("c"))
        old = prev.select("column_name", F.col("top_value").alias("v"), F.col("top_count").alias("c"))
        candidates = values.unionByName(old.join(values.select("column_name", "v"), ["column_name", "v"], "left_anti"))
        best = candidates.groupBy("column_name").agg(
            F.min(F.struct((-F.col("c")).alias("neg"), F.col("v").alias("v"))).alias("_b")
        )
        merged = (
            prev.select("column_name", "non_null_count")
            .join(totals, "column_name", "full")
            .join(best, "column_name", "full")
            .select(
                "column_name",
                F.col("_b.v").alias("top_value"),
                (-F.col("_b.neg")).alias("top_count"),
                F.coalesce("_n_new", "non_null_count").alias("non_null_count"),
            )
        )
        write_batch_partition(merged, batch_id, leaders_path)

    run_available(freq, sink, f"{state}/checkpoint", "update")
    leaders = read_or_empty(spark, leaders_path, schema)
    latest = leaders.groupBy("column_name").agg(F.max("batch_id").alias("batch_id"))
    current = leaders.join(latest, ["column_name", "batch_id"])
    out = LF.column_frame(spark, cols).join(current, "column_name", "left")
    n = F.coalesce("non_null_count", F.lit(0).cast("bigint"))
    tc = F.coalesce("top_count", F.lit(0).cast("bigint"))
    return out.orderBy("column_position").select(
        "column_name", "top_value", tc.alias("top_count"), X.pct(tc, n).alias("top_pct")
    )


def running_time_span(
    spark: SparkSession, path: str, state: str, columns: list[str], max_files: int | None = None
) -> DataFrame:
    """Running earliest, latest and span of time columns; late rows count in full."""
    cols = ty.family_columns(spark.read.parquet(path), ty.TEMPORAL, columns)
    long = LF.temporal_long(stream_table(spark, path, max_files), cols)
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("non_null_count"), F.min("t").alias("min_time"), F.max("t").alias("max_time")
    )
    result = f"{state}/result"
    run_available(agg, overwrite_table(result), f"{state}/checkpoint", "complete")
    stored = read_or_empty(
        spark, result, "column_name string, non_null_count bigint, min_time timestamp_ntz, max_time timestamp_ntz"
    )
    out = LF.column_frame(spark, cols).join(stored, "column_name", "left")
    return out.orderBy("column_position").select(
        "column_name",
        F.coalesce("non_null_count", F.lit(0).cast("bigint")).alias("non_null_count"),
        "min_time",
        "max_time",
        X.span_micros(F.col("min_time"), F.col("max_time")).alias("span_micros"),
    )


def running_value_freq(
    spark: SparkSession, path: str, state: str, columns: list[str], max_files: int | None = None
) -> DataFrame:
    """Exact running frequency table ``(column_name, x, cnt)`` of numeric columns.

    Each batch stores the counts of its own rows. They are merged as they grow in number, so a
    refresh reads few files however many batches there were.
    """
    cols = ty.numeric_columns(spark.read.parquet(path), columns, strict=True)
    counts = CountGenerations(spark, f"{state}/values", "column_name string, x double, cnt bigint")

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts.add(_numeric_long(batch, cols).groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("cnt")), batch_id)

    run_available(stream_table(spark, path, max_files), sink, f"{state}/checkpoint")
    return counts.read()


def summary_from_freq(freq: DataFrame, keys: list[str]) -> DataFrame:
    """The fourteen-statistic numeric summary per group from an exact frequency table."""
    out = N.freq_statistics(by_range(freq, keys), keys)

    def r4(c: str) -> F.Column:
        return X.round_half_even(F.col(c), 4)

    return out.select(
        *keys,
        "non_null_count",
        r4("_mean").alias("mean"),
        r4("median").alias("median"),
        r4("_std").alias("stddev"),
        r4("_min").alias("min_value"),
        r4("q1").alias("q1"),
        r4("q3").alias("q3"),
        r4("_max").alias("max_value"),
        r4("iqr").alias("iqr"),
        r4("lower_fence").alias("lower_fence"),
        r4("upper_fence").alias("upper_fence"),
        X.pct(F.col("outlier_count"), F.col("non_null_count"), empty=None).alias("outlier_pct"),
        "outlier_count",
        r4("_skew").alias("skewness"),
        r4("_kurt").alias("kurtosis"),
    )


def running_numeric_summary(
    spark: SparkSession, path: str, state: str, columns: list[str], max_files: int | None = None
) -> DataFrame:
    """Exact running numeric summary from the running frequency table."""
    freq = running_value_freq(spark, path, state, columns, max_files)
    summary = summary_from_freq(freq, ["column_name"])
    base = spark.createDataFrame([(c,) for c in columns], "column_name string")
    out = base.join(summary, "column_name", "left")
    return out.withColumn("non_null_count", F.coalesce("non_null_count", F.lit(0).cast("bigint")))


def running_outlier_share(
    spark: SparkSession, path: str, state: str, columns: list[str], max_files: int | None = None
) -> DataFrame:
    """Outlier count and share over everything received, judged against the final fences."""
    s = running_numeric_summary(spark, path, state, columns, max_files)
    return s.select(
        "column_name",
        "non_null_count",
        F.coalesce("outlier_count", F.lit(0).cast("bigint")).alias("outlier_count"),
        "outlier_pct",
    )


def running_diagnosis(spark: SparkSession, path: str, state: str, max_files: int | None = None) -> DataFrame:
    """Running variable type, missing share and severity of every column, stored after each batch."""
    cols = _schema_cols(spark, path)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += C._facts_exprs(c, L.ORDINAL_KEYWORDS)
    agg = stream_table(spark, path, max_files).agg(*aggs)
    result = f"{state}/result"

    def sink(batch: DataFrame, batch_id: int) -> None:
        present = set(batch.columns)

        def fact(prefix: str, c: ty.ColumnInfo) -> F.Column:
            name = f"{prefix}{c.position}"
            return F.col(name) if name in present else F.lit(0).cast("bigint")

        entries = F.array(
            *[
                F.struct(
                    F.lit(c.name).alias("column_name"),
                    F.lit(c.position).cast("int").alias("column_position"),
                    F.lit(c.family).alias("type_family"),
                    fact("_miss", c).alias("null_count"),
                    fact("_frac", c).alias("fractional_count"),
                    fact("_ord", c).alias("ordinal_hits"),
                )
                for c in cols
            ]
        )
        facts = batch.select(F.col("_rows").alias("row_count"), F.inline(entries)).withColumn(
            "non_null_count", F.col("row_count") - F.col("null_count")
        )
        pct = X.pct(F.col("null_count"), F.col("row_count"))
        facts.select(
            "column_name",
            "column_position",
            C.variable_type_expr().alias("variable_type"),
            pct.alias("null_pct"),
            L.severity(pct).alias("severity"),
        ).write.mode("overwrite").parquet(result)

    run_available(agg, sink, f"{state}/checkpoint", "complete")
    return read_or_empty(
        spark, result, "column_name string, column_position int, variable_type string, null_pct double, severity string"
    )


def running_daily_null_counts(
    spark: SparkSession, path: str, state: str, day_column: str, columns: list[str], max_files: int | None = None
) -> DataFrame:
    """Missing counts per calendar day of ``day_column``, kept for every day so late rows
    update their own day."""
    all_cols = _schema_cols(spark, path)
    by_name = {c.name: c for c in all_cols}
    cols = [by_name[c] for c in columns]
    day = X.utc_wall_clock(day_column, by_name[day_column].dtype).cast("date")
    agg = stream_table(spark, path, max_files).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(X.is_missing(c.name, c.dtype)).alias(f"_n{c.position}") for c in cols],
    )
    result = f"{state}/result"

    def sink(batch: DataFrame, batch_id: int) -> None:
        long = batch.select("day", "row_count", F.inline(_long_entries(cols, "_n")))
        long.select(
            "day", "column_name", "row_count", "null_count",
            X.pct(F.col("null_count"), F.col("row_count")).alias("null_pct"),
        ).write.mode("overwrite").parquet(result)

    run_available(agg, sink, f"{state}/checkpoint", "complete")
    return read_or_empty(
        spark, result, "day date, column_name string, row_count bigint, null_count bigint, null_pct double"
    )
