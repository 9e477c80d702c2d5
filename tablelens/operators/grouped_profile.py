"""Column profiles within groups, computed from partial results that can be stored and merged.

:func:`partial_results` boils rows down to counters per column and to frequency tables. Both
add up: the partial results of two sets of rows, put together and summed, are those of all the
rows. So they serve a table cut into groups (:func:`profile_by_group`) as well as a table that
grows delivery by delivery (:mod:`tablelens.operators.running_profile`).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions import expressions as X
from tablelens.functions import labels as L
from tablelens.functions import types as ty
from tablelens.operators import classify as C
from tablelens.operators import longform as LF
from tablelens.operators import numeric as N
from tablelens.operators.quantiles import by_range, join_on

#: Column that names the group of a partial result.
GROUP = "_group"

FACTS = ["row_count", "null_count", "non_null_count", "fractional_count", "ordinal_hits"]

FIELDS = [
    "column_name", "variable_type", "row_count", "non_null_count", "null_count", "null_pct", "distinct_count",
    "min_value", "q1", "median", "mean", "q3", "max_value", "mode_count", "modality", "value_range", "iqr",
    "variance", "stddev", "lower_fence", "upper_fence", "outlier_pct", "skewness", "skew_class", "kurtosis",
    "kurtosis_class", "top_value", "top_count", "top_pct", "min_time", "max_time", "span_micros",
]


class Partial(NamedTuple):
    """Partial results of some rows, each table with the group's column GROUP.

    ``facts``: counters per column; ``numbers``, ``texts`` and ``times``: rows per distinct value.
    """

    facts: DataFrame
    numbers: DataFrame
    texts: DataFrame
    times: DataFrame


def partial_results(df: DataFrame, group: str, columns: list[str] | None = None) -> Partial:
    """Partial results of ``columns`` within each value of the column ``group``, NULL included."""
    cols = [c for c in ty.columns_of(df, columns) if c.name != group]
    keyed = df.select(X.col(group).alias(GROUP), *[X.col(c.name) for c in cols])

    def of(family: str) -> list[ty.ColumnInfo]:
        return [c for c in cols if c.family == family]

    return Partial(
        C.column_facts(keyed, [c.name for c in cols], by=[GROUP]),
        LF.numeric_freq(keyed, of(ty.NUMERIC), [GROUP]),
        LF.categorical_freq(keyed, of(ty.CATEGORICAL), [GROUP]),
        LF.temporal_freq(keyed, of(ty.TEMPORAL), [GROUP]),
    )


def profile_of(parts: Partial) -> DataFrame:
    """Profile rows ``(GROUP, FIELDS...)`` of each group's partial results."""
    keys = [GROUP, "column_name"]
    numbers = N.freq_statistics(by_range(parts.numbers, keys), keys)
    times = _tops(parts.times, "t", F.min("t").alias("min_time"), F.max("t").alias("max_time"))
    return profile_rows(parts.facts, numbers, _tops(parts.texts, "value"), times)


def profile_rows(facts: DataFrame, numbers: DataFrame, texts: DataFrame, times: DataFrame) -> DataFrame:
    """Profile rows ``(GROUP, FIELDS...)`` from the statistics of each group and column.

    ``numbers`` has the columns of :func:`tablelens.operators.numeric.freq_statistics`, ``texts`` and
    ``times`` have ``distinct_count``, ``top`` and ``top_count``, times ``min_time`` and ``max_time`` too.
    Fields that do not apply to a column's type, or are undefined, are NULL. Percentages are
    rounded half to even to 2 places, other statistics to 4.
    """
    keys = [GROUP, "column_name"]
    numbers, texts = numbers.drop("non_null_count"), texts.withColumnRenamed("top", "top_value")
    text = X.time_text(F.col("top"))
    dates = facts.where("storage_type = 'date'").select(*keys, F.lit(True).alias("is_date"))
    times = join_on(times, dates, keys, "left").withColumn(
        "top_value", F.when(F.col("is_date"), X.time_text(F.col("top"), date_only=True)).otherwise(text)
    )
    found = numbers.unionByName(texts, allowMissingColumns=True).unionByName(times.drop("top", "is_date"), allowMissingColumns=True)
    out = join_on(facts, found, keys, "left")

    family, none = F.col("type_family"), F.lit(0).cast("bigint")
    numeric, listed = family == ty.NUMERIC, family.isin(ty.CATEGORICAL, ty.TEMPORAL)

    def r4(name: str):
        return X.round_half_even(F.col(name), 4)

    modes = F.when(numeric, F.coalesce("mode_count", none))
    values = {
        "variable_type": C.variable_type_expr(),
        "null_pct": X.pct(F.col("null_count"), F.col("row_count")),
        "distinct_count": F.when(family != ty.UNSUPPORTED, F.coalesce("distinct_count", none)),
        **{name: r4(source) for name, source in {
            "min_value": "_min", "q1": "q1", "median": "median", "mean": "_mean", "q3": "q3", "max_value": "_max",
            "iqr": "iqr", "variance": "_var", "stddev": "_std", "lower_fence": "lower_fence",
            "upper_fence": "upper_fence", "skewness": "_skew", "kurtosis": "_kurt",
        }.items()},
        "value_range": X.round_half_even(F.col("_max") - F.col("_min"), 4),
        "mode_count": modes,
        "modality": L.modality(modes),
        "outlier_pct": F.when(numeric, X.pct(F.coalesce("outlier_count", none), F.col("non_null_count"), empty=None)),
        "skew_class": F.when(numeric, L.skew_class(F.col("_skew"))),
        "kurtosis_class": F.when(numeric, L.kurtosis_class(F.col("_kurt"))),
        "top_count": F.when(listed, F.coalesce("top_count", none)),
        "top_pct": F.when(listed, X.pct(F.coalesce("top_count", none), F.col("non_null_count"))),
        "span_micros": X.span_micros(F.col("min_time"), F.col("max_time")),
    }
    return out.select(GROUP, *[values[name].alias(name) if name in values else name for name in FIELDS])


def _tops(freq: DataFrame, value: str, *more) -> DataFrame:
    """Per group and column: the value held by most rows (the smallest on ties) and its count."""
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col(value).alias("top"))).alias("best")
    tops = freq.groupBy(GROUP, "column_name").agg(best, F.count(F.lit(1)).alias("distinct_count"), *more)
    return tops.select("*", F.col("best.top").alias("top"), (-F.col("best.neg")).alias("top_count")).drop("best")


def profile_by_group(df: DataFrame, by: str, columns: list[str] | None = None) -> DataFrame:
    """Profile every other column of ``df`` within each value of the scalar column ``by``.

    NULL is a group of its own; NaN and -0.0 count as Spark groups them. One row per group and
    column. The frequency tables are dealt by value, so a group that holds most rows is spread
    over many tasks.
    """
    (column,) = ty.columns_of(df, [by])
    if column.family == ty.UNSUPPORTED:
        raise ValueError(f"cannot group by {by}: {column.storage_type} is not a scalar type")
    profiled = profile_of(partial_results(df, by, columns))
    return profiled.select(F.col(GROUP).alias(by), *FIELDS)
