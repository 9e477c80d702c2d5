"""Compare two parts of a table column by column: missing cells, new values, moved distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions import expressions as X
from tablelens.functions import types as ty
from tablelens.operators import classify as C
from tablelens.operators import longform as LF
from tablelens.operators.quantiles import RANGE, up_to_here
from tablelens.sources.checkpoint import reuse

AFTER = "_after"


def profile_drift(df: DataFrame, after: Column, columns: list[str] | None = None) -> DataFrame:
    """How each scalar column differs between the rows where ``after`` holds and all others.

    Returns the missing share of both parts (NULL for a part without rows), ``new_value_count``
    (different values found only where ``after`` holds) and ``distance``. For numbers and times
    that is the largest difference between the parts' shares of values up to any point, for text
    and booleans half the summed difference between the shares of each value: 0 for equal
    distributions, 1 for parts with nothing in common, NULL if a part has no present value.
    """
    cols = [c for c in ty.columns_of(df, columns) if c.family != ty.UNSUPPORTED]
    parted = df.select(F.coalesce(after, F.lit(False)).alias(AFTER), *[X.col(c.name) for c in cols])
    facts = C.column_facts(parted, [c.name for c in cols], by=[AFTER])

    def part(name: str, later: bool) -> Column:
        return F.max(F.when(F.col(AFTER) == later, F.col(name)))

    null_pct = X.pct(F.col("null_count"), F.col("row_count"))
    missing = facts.withColumn("null_pct", null_pct).groupBy("column_name", "column_position").agg(
        part("null_pct", False).alias("before_null_pct"), part("null_pct", True).alias("after_null_pct")
    )
    ordered = [c for c in cols if c.family in (ty.NUMERIC, ty.TEMPORAL) and not ty.is_boolean(c.dtype)]
    named = [c for c in cols if c not in ordered]
    moved = _ordered_distance(parted, ordered).unionByName(_named_distance(parted, named))
    out = missing.join(moved, "column_name", "left").orderBy("column_position")
    return out.select(
        "column_name", "before_null_pct", "after_null_pct",
        F.coalesce("new_value_count", F.lit(0).cast("bigint")).alias("new_value_count"),
        X.round_half_even(F.col("distance"), 4).alias("distance"),
    )


def _both() -> list[Column]:
    """Counts of a value before and after."""
    count = F.col("cnt")
    return [F.sum(F.when(F.col(AFTER), 0).otherwise(count)).alias("b"), F.sum(F.when(F.col(AFTER), count).otherwise(0)).alias("a")]


def _named_distance(df: DataFrame, cols: list[ty.ColumnInfo]) -> DataFrame:
    """Half the summed difference between the shares of each value."""
    both = reuse(LF.text_freq(df, cols, [AFTER]).groupBy("column_name", "head", "digest").agg(*_both()))
    # One row for each column of the table.
    totals = F.broadcast(both.groupBy("column_name").agg(F.sum("b").alias("before"), F.sum("a").alias("after")))
    apart = F.abs(F.try_divide("b", "before") - F.try_divide("a", "after"))
    return both.join(totals, "column_name").groupBy("column_name").agg(
        F.count_if(F.col("b") == 0).alias("new_value_count"), (F.sum(apart) / 2).alias("distance")
    )


def _ordered_distance(df: DataFrame, cols: list[ty.ColumnInfo]) -> DataFrame:
    """The largest difference between the running shares of both parts.

    The values are dealt by range: totals per range tell where each range starts, and running
    totals within the ranges do the rest, so no task holds a whole column.
    """
    times = LF.temporal_freq(df, [c for c in cols if c.family == ty.TEMPORAL], [AFTER])
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = X.span_micros(epoch, F.col("t"))
    times = times.select(AFTER, "column_name", micros.alias("ikey"), micros.cast("double").alias("x"), "cnt")
    freq = LF.numeric_freq(df, [c for c in cols if c.family == ty.NUMERIC], [AFTER]).unionByName(times, allowMissingColumns=True)

    key = ["column_name", "x", "ikey", "dkey", "skey"]
    # Equal values share a range, so they are added up where they lie.
    both = freq.repartitionByRange("column_name", "x").groupBy(*key).agg(*_both())
    both = reuse(both.withColumn(RANGE, F.spark_partition_id()))
    ranges = both.groupBy("column_name", RANGE).agg(F.min("x").alias("least"), F.sum("b").alias("b"), F.sum("a").alias("a"))
    column = Window.partitionBy("column_name")
    ranges = ranges.select(
        "column_name", RANGE,
        *[(F.sum(x).over(up_to_here(["column_name"], "least")) - F.col(x)).alias(f"{x}_start") for x in "ba"],
        *[F.sum(x).over(column).alias(f"{x}_all") for x in "ba"],
    )
    spread = ["column_name", RANGE]
    # Integers and decimals that are equal as doubles keep their own order.
    here = Window.partitionBy(*spread).orderBy("x", "ikey", F.col("skey").try_cast("decimal(38,18)"), "skey").rowsBetween(Window.unboundedPreceding, 0)
    shares = [F.try_divide(F.col(f"{x}_start") + F.sum(x).over(here), F.col(f"{x}_all")) for x in "ba"]
    apart = both.join(ranges, spread).select("column_name", "b", F.abs(shares[0] - shares[1]).alias("apart"))
    return apart.groupBy("column_name").agg(F.count_if(F.col("b") == 0).alias("new_value_count"), F.max("apart").alias("distance"))
