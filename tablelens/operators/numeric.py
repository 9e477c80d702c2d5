"""Numeric operators: moments, exact quartiles, Tukey fences, outliers, shape and modes.

Statistics are computed on doubles (integers are cast, so ranges never overflow), with
NaN treated as missing. Moments come from one partial aggregate per task over the long
form; quartiles, outliers and modes come from the frequency table, one row per distinct
value, which Spark shuffles once and reuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions import expressions as X
from tablelens.functions import labels as L
from tablelens.functions import shape as S
from tablelens.functions.types import ColumnInfo, is_floating, numeric_columns
from tablelens.operators import longform as LF
from tablelens.operators.quantiles import (
    QUARTILES,
    RANGE,
    by_range,
    exact_quantiles,
    interpolated,
    join_on,
    rank_columns,
    up_to_here,
    values_at_ranks,
)
from tablelens.sources.checkpoint import reuse

SUMMARY_COLUMNS = [
    "column_name", "non_null_count", "mean", "median", "stddev", "min_value", "q1", "q3",
    "max_value", "iqr", "lower_fence", "upper_fence", "outlier_pct", "skewness", "kurtosis",
]


def _base(df: DataFrame, cols: list[ColumnInfo]) -> DataFrame:
    return LF.column_frame(df.sparkSession, cols).select("column_name", "column_position")


def moments_from_long(long: DataFrame, keys: list[str]) -> DataFrame:
    """Count, mean, sample variance and deviation, extremes and shape per group of ``x``.

    One partial aggregate per task; the shuffle carries one buffer row per task and group.
    """
    return long.groupBy(*keys).agg(
        F.count("x").alias("non_null_count"),
        F.avg("x").alias("_mean"),
        F.var_samp("x").alias("_var"),
        F.min("x").alias("_min"),
        F.max("x").alias("_max"),
        F.skewness("x").alias("_g1"),
        F.kurtosis("x").alias("_g2"),
        F.count_if(L.is_fractional(F.col("x"))).alias("_fractional"),
    ).withColumns(
        {
            "_std": X.nan_to_null(F.sqrt(F.col("_var"))),
            "_skew": S.corrected_skewness(F.col("_g1"), F.col("non_null_count")),
            "_kurt": S.corrected_kurtosis(F.col("_g2"), F.col("non_null_count")),
        }
    )


def moments_from_sums() -> list[Column]:
    """Mean, spread and shape of a table's groups, undefined ones NULL.

    Reads ``non_null_count``, ``_min``, ``_max``, ``_mean`` and ``_s2`` to ``_s4``, the summed
    second to fourth powers of the distances from the mean.
    """
    # The mean of equal values can miss them by one bit; their spread is zero all the same.
    constant = (F.col("_min") == F.col("_max")) & (F.abs("_min") < float("inf"))
    s2 = F.when(constant, 0.0).otherwise(F.col("_s2"))
    n = F.col("non_null_count").cast("double")
    m2, m3, m4 = s2 / n, F.col("_s3") / n, F.col("_s4") / n
    var = F.when(n >= 2, F.try_divide(s2, n - 1))
    g1 = F.when(m2 > 0, F.try_divide(m3, F.pow(m2, 1.5)))
    g2 = F.when(m2 > 0, F.try_divide(m4, m2 * m2) - 3)
    return [
        X.nan_to_null(F.col("_mean")).alias("_mean"),
        X.nan_to_null(var).alias("_var"),
        X.nan_to_null(F.sqrt(var)).alias("_std"),
        S.corrected_skewness(g1, F.col("non_null_count")).alias("_skew"),
        S.corrected_kurtosis(g2, F.col("non_null_count")).alias("_kurt"),
    ]


def freq_statistics(
    freq: DataFrame, keys: list[str], probs: dict[str, float] = QUARTILES, listed: int = 5
) -> DataFrame:
    """Every numeric statistic per group of a table ``(keys..., x, cnt)`` made by ``by_range``.

    Three passes over the table, whatever its size and the number of statistics:

    1. totals per group and value range, from which a window over these few rows gives each
       group's count, distinct values, mean, extremes, fractional count and top count;
    2. with each range's values in order: central moments, the values at the quantile ranks,
       the number of modes and the ``listed`` smallest modes;
    3. the number of values strictly outside the unrounded Tukey fences.

    Returns unrounded columns; the ``modes`` list is empty when there are more than
    ``listed`` modes.
    """
    spread = [*keys, RANGE]
    f = freq.select(*spread, "x", F.col("cnt").cast("bigint").alias("cnt"))
    parts = f.groupBy(*spread).agg(
        F.sum("cnt").alias("_c"),
        F.count(F.lit(1)).alias("_d"),
        F.sum(F.col("cnt") * F.col("x")).alias("_s1"),
        F.min("x").alias("_least"),
        F.max("x").alias("_most"),
        F.sum(F.when(L.is_fractional(F.col("x")), F.col("cnt")).otherwise(0)).alias("_f"),
        F.max("cnt").alias("_top"),
    )
    group = Window.partitionBy(*keys)
    totals = {
        "non_null_count": F.sum("_c").over(group),
        "distinct_count": F.sum("_d").over(group),
        "_mean": F.try_divide(F.sum("_s1").over(group), F.sum("_c").over(group).cast("double")),
        "_min": F.min("_least").over(group),
        "_max": F.max("_most").over(group),
        "_fractional": F.sum("_f").over(group),
        "mode_frequency": F.max("_top").over(group),
    }
    before = F.sum("_c").over(up_to_here(keys, "_least")) - F.col("_c")
    parts = parts.select(*spread, before.alias("_before"), *[c.alias(name) for name, c in totals.items()])
    # One row per group and range: materialised once, as both later passes read it.
    parts = reuse(parts.withColumns(rank_columns(F.col("non_null_count"), probs)))

    at_top = F.col("cnt") == F.col("mode_frequency")
    in_order = up_to_here(spread, "x")
    # Rows are put in order before the totals are joined to them. A range that holds modes of its
    # group has them as its own most frequent values.
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = f.withColumns({"_end": F.sum("cnt").over(in_order), "_most_here": F.max("cnt").over(whole)})
    ordered = ordered.withColumn("_mode_rank", F.count_if(F.col("cnt") == F.col("_most_here")).over(in_order)).drop("_most_here")
    placed = join_on(ordered, parts, spread).withColumn("_end", F.col("_before") + F.col("_end"))
    d = F.col("x") - F.col("_mean")
    out = placed.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in totals],
        F.sum(F.col("cnt") * d * d).alias("_s2"),
        F.sum(F.col("cnt") * d * d * d).alias("_s3"),
        F.sum(F.col("cnt") * d * d * d * d).alias("_s4"),
        F.count_if(at_top).alias("mode_count"),
        F.array_sort(F.collect_list(F.when(at_top & (F.col("_mode_rank") <= listed), F.col("x")))).alias("_first_modes"),
        *values_at_ranks("x", "cnt", probs),
    )
    few = F.col("mode_count") <= listed
    out = out.select(
        *keys,
        *[c for c in totals if c != "_mean"],
        "mode_count",
        *moments_from_sums(),
        F.when(few, F.col("_first_modes")).otherwise(F.array().cast("array<double>")).alias("modes"),
        *[interpolated(name).alias(name) for name in probs],
    )
    if not {"q1", "q3"} <= set(probs):
        return out
    out = reuse(fences_from_quartiles(out))
    counts = outlier_counts(f, out, keys)
    return join_on(out, counts, keys, "left").withColumn(
        "outlier_count", F.coalesce("outlier_count", F.lit(0).cast("bigint"))
    )


def numeric_moments(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Unrounded moments of each numeric column; all-missing columns keep a row with n = 0.

    One aggregate scan over the values: each task ships one buffer row per column.
    """
    cols = numeric_columns(df, columns)
    stats = moments_from_long(LF.numeric_values_long(df, cols), ["column_name"])
    out = _base(df, cols).join(stats, "column_name", "left")
    return out.withColumn("non_null_count", F.coalesce("non_null_count", F.lit(0).cast("bigint")))


def fences_from_quartiles(q: DataFrame) -> DataFrame:
    """Add ``iqr`` and the unrounded Tukey fences to a table with ``q1`` and ``q3``.

    With both quartiles at the same infinity there are no fences, and nothing lies outside.
    """
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns(
        {
            "iqr": iqr,
            "lower_fence": X.nan_to_null(F.col("q1") - F.lit(1.5) * iqr),
            "upper_fence": X.nan_to_null(F.col("q3") + F.lit(1.5) * iqr),
        }
    )


def per_range(freq: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join a row per group to a ``by_range`` table, with the range as part of the key.

    A group that holds most of the values is so joined in as many tasks as it has ranges.
    """
    spread = [*keys, RANGE]
    return join_on(freq, join_on(freq.select(*spread).distinct(), groups, keys), spread)


def outlier_counts(freq: DataFrame, fences: DataFrame, keys: list[str]) -> DataFrame:
    """Number of values strictly outside the fences, per group of a ``by_range`` table."""
    outside = (F.col("x") < F.col("lower_fence")) | (F.col("x") > F.col("upper_fence"))
    joined = per_range(freq.select(*keys, RANGE, "x", "cnt"), fences.select(*keys, "lower_fence", "upper_fence"), keys)
    return joined.groupBy(*keys).agg(F.sum(F.when(outside, F.col("cnt")).otherwise(0)).alias("outlier_count"))


def quartile_table(freq: DataFrame, keys: list[str]) -> DataFrame:
    """Exact quartiles, IQR and fences per group (unrounded)."""
    return fences_from_quartiles(exact_quantiles(freq, keys, "x", "cnt", QUARTILES))


def quartiles(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact interpolated ``q1, median, q3, iqr`` per numeric column, rounded to 4 places."""
    cols = numeric_columns(df, columns)
    q = quartile_table(by_range(LF.numeric_freq(df, cols), ["column_name"]), ["column_name"])
    out = _base(df, cols).join(q, "column_name", "left")
    return out.orderBy("column_position").select(
        "column_name", *[X.round_half_even(F.col(c), 4).alias(c) for c in ["q1", "median", "q3", "iqr"]]
    )


def tukey_fences(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Tukey fences from exact quartiles: ``q1 - 1.5 iqr`` and ``q3 + 1.5 iqr``, rounded at the end."""
    cols = numeric_columns(df, columns)
    q = quartile_table(by_range(LF.numeric_freq(df, cols), ["column_name"]), ["column_name"])
    out = _base(df, cols).join(q, "column_name", "left")
    names = ["q1", "q3", "iqr", "lower_fence", "upper_fence"]
    return out.orderBy("column_position").select("column_name", *[X.round_half_even(F.col(c), 4).alias(c) for c in names])


def outlier_share(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count and share of Tukey outliers per numeric column; share NULL with no values."""
    cols = numeric_columns(df, columns)
    freq = by_range(LF.numeric_freq(df, cols), ["column_name"])
    fences = quartile_table(freq, ["column_name"])
    counts = outlier_counts(freq, fences, ["column_name"])
    out = _base(df, cols).join(fences.select("column_name", "n"), "column_name", "left").join(
        counts, "column_name", "left"
    )
    n = F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    oc = F.coalesce(F.col("outlier_count"), F.lit(0).cast("bigint"))
    return out.orderBy("column_position").select(
        "column_name",
        n.alias("non_null_count"),
        oc.alias("outlier_count"),
        X.pct(oc, n, empty=None).alias("outlier_pct"),
    )


def numeric_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fourteen statistics per numeric column: count, centre, spread, quartiles, fences,
    outlier share and bias-corrected shape.

    Requested columns must exist and be numeric. Statistics are rounded half to even to
    4 places and the outlier share to 2; undefined results are NULL.
    """
    cols = numeric_columns(df, columns, strict=True)
    return summary_from_parts(df, cols).select(*SUMMARY_COLUMNS)


def summary_from_parts(df: DataFrame, cols: list[ColumnInfo]) -> DataFrame:
    """All numeric statistics per column, rounded, ordered by column position."""
    freq = by_range(LF.numeric_freq(df, cols), ["column_name"])
    stats = freq_statistics(freq, ["column_name"])
    out = _base(df, cols).join(stats, "column_name", "left")

    def r4(c: str):
        return X.round_half_even(F.col(c), 4)

    n = F.coalesce("non_null_count", F.lit(0).cast("bigint"))
    return out.orderBy("column_position").select(
        "column_name",
        "column_position",
        n.alias("non_null_count"),
        r4("_mean").alias("mean"),
        r4("median").alias("median"),
        r4("_std").alias("stddev"),
        r4("_var").alias("variance"),
        r4("_min").alias("min_value"),
        r4("q1").alias("q1"),
        r4("q3").alias("q3"),
        r4("_max").alias("max_value"),
        X.round_half_even(F.col("_max") - F.col("_min"), 4).alias("value_range"),
        r4("iqr").alias("iqr"),
        r4("lower_fence").alias("lower_fence"),
        r4("upper_fence").alias("upper_fence"),
        X.pct(F.coalesce("outlier_count", F.lit(0)), n, empty=None).alias("outlier_pct"),
        F.coalesce("outlier_count", F.lit(0).cast("bigint")).alias("outlier_count"),
        r4("_skew").alias("skewness"),
        L.skew_class(F.col("_skew")).alias("skew_class"),
        r4("_kurt").alias("kurtosis"),
        L.kurtosis_class(F.col("_kurt")).alias("kurtosis_class"),
        F.coalesce("_fractional", F.lit(0).cast("bigint")).alias("fractional_count"),
        F.coalesce("distinct_count", F.lit(0).cast("bigint")).alias("distinct_count"),
        F.coalesce("mode_count", F.lit(0).cast("bigint")).alias("mode_count"),
        F.coalesce("mode_frequency", F.lit(0).cast("bigint")).alias("mode_frequency"),
        F.coalesce("modes", F.array().cast("array<double>")).alias("modes"),
    )


def distribution_shape(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis with their labels, per numeric column."""
    m = numeric_moments(df, columns)
    return m.orderBy("column_position").select(
        "column_name",
        X.round_half_even(F.col("_skew"), 4).alias("skewness"),
        L.skew_class(F.col("_skew")).alias("skew_class"),
        X.round_half_even(F.col("_kurt"), 4).alias("kurtosis"),
        L.kurtosis_class(F.col("_kurt")).alias("kurtosis_class"),
    )


def mean_and_dispersion(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Mean, sample variance (divisor n - 1) and standard deviation per numeric column."""
    m = numeric_moments(df, columns)
    return m.orderBy("column_position").select(
        "column_name",
        "non_null_count",
        X.round_half_even(F.col("_mean"), 4).alias("mean"),
        X.round_half_even(F.col("_var"), 4).alias("variance"),
        X.round_half_even(F.col("_std"), 4).alias("stddev"),
    )


def numeric_extremes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Minimum, maximum and range on doubles, so wide integer ranges never overflow."""
    m = numeric_moments(df, columns)
    return m.orderBy("column_position").select(
        "column_name",
        X.round_half_even(F.col("_min"), 4).alias("min_value"),
        X.round_half_even(F.col("_max"), 4).alias("max_value"),
        X.round_half_even(F.col("_max") - F.col("_min"), 4).alias("value_range"),
    )


def modes_from_freq(freq: DataFrame, keys: list[str], listed: int = 5) -> DataFrame:
    """Modes per group of a table ``(keys..., x, cnt)`` made by ``by_range``.

    Returns ``mode_frequency`` (the top count), ``mode_count`` (values holding it) and
    ``modes``: the modes as doubles in ascending order when there are at most
    ``listed`` of them, else an empty list. Each value range gives its ``listed`` smallest
    modes at most, so an all-unique column costs no more than any other.
    """
    spread = [*keys, RANGE]
    top = freq.groupBy(*keys).agg(F.max("cnt").alias("mode_frequency"))
    at_top = per_range(freq.select(*spread, "x", "cnt"), top, keys).where(F.col("cnt") == F.col("mode_frequency"))
    place = F.row_number().over(Window.partitionBy(*spread).orderBy("x"))
    out = at_top.withColumn("_place", place).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("mode_count"),
        F.max("mode_frequency").alias("mode_frequency"),
        F.array_sort(F.collect_list(F.when(F.col("_place") <= listed, F.col("x")))).alias("_first"),
    )
    few = F.when(F.col("mode_count") <= listed, F.col("_first")).otherwise(F.array().cast("array<double>"))
    return out.select(*keys, "mode_count", "mode_frequency", few.alias("modes"))


def numeric_modes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Modes of each numeric column with count, frequency, listed values and modality band."""
    cols = numeric_columns(df, columns)
    modes = modes_from_freq(by_range(LF.numeric_freq(df, cols), ["column_name"]), ["column_name"])
    out = _base(df, cols).join(modes, "column_name", "left")
    mc = F.coalesce("mode_count", F.lit(0).cast("bigint"))
    return out.orderBy("column_position").select(
        "column_name",
        mc.alias("mode_count"),
        F.coalesce("mode_frequency", F.lit(0).cast("bigint")).alias("mode_frequency"),
        F.coalesce("modes", F.array().cast("array<double>")).alias("modes"),
        L.modality(mc).alias("modality"),
    )


def outliers(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """Rows whose ``column`` lies strictly outside its Tukey fences, with ``side``.

    Fences come from the exact quartiles of all present values; rows with a missing
    value never appear; repeated rows appear as often as they occur. The fences are one
    row of two numbers, fetched once and applied as literal bounds, so the row pass is a
    map-only scan whose filter Spark pushes into the Parquet reader.
    """
    cols = numeric_columns(df, [column], strict=True)
    c = cols[0]
    fences = quartile_table(by_range(LF.numeric_freq(df, cols), ["column_name"]), ["column_name"]).select("lower_fence", "upper_fence").first()
    keep = list(df.columns) if keep is None else keep
    lo = fences["lower_fence"] if fences is not None else None
    hi = fences["upper_fence"] if fences is not None else None
    x = X.present_double(c.name, c.dtype)
    rows = df.select(*[X.col(k).alias(k) for k in keep], x.alias("_x"))
    if lo is None or hi is None:
        return rows.where(F.lit(False)).select(
            *keep, F.lit(None).cast("string").alias("side"),
            F.lit(None).cast("double").alias("lower_fence"), F.lit(None).cast("double").alias("upper_fence"),
        )
    low, high = F.col("_x") < F.lit(lo), F.col("_x") > F.lit(hi)
    if is_floating(c.dtype):
        # The raw comparison is its own conjunct so the Parquet reader can use it;
        # NaN, which Spark orders above every number, is excluded separately.
        raw = X.col(c.name)
        rows = df.where(((raw < F.lit(lo)) | (raw > F.lit(hi))) & ~F.isnan(raw)).select(
            *[X.col(k).alias(k) for k in keep], x.alias("_x")
        )
    else:
        rows = rows.where(low | high)
    return rows.select(
        *keep,
        F.when(low, "low").otherwise("high").alias("side"),
        F.lit(lo).cast("double").alias("lower_fence"),
        F.lit(hi).cast("double").alias("upper_fence"),
    )
