"""Long ("column_name", value) forms of a table, one per type family, and their frequency tables.

A single ``unpivot`` (Spark's ``Expand``) turns the selected columns into rows without a
shuffle; Catalyst prunes the scan to exactly those columns. Values of each family share
one representation:

* numeric: exact keys ``ikey`` (bigint), ``dkey`` (double), ``skey`` (decimal text) and
  the double ``x`` used for statistics;
* categorical: ``value`` as text (binary as lower-case hex);
* temporal: ``t`` as ``timestamp_ntz`` (zoned times at UTC, dates at midnight).

Missing values are dropped in the long form; counts of missing cells come from
:mod:`tablelens.operators.missing`, so all-missing columns are restored by joining
onto :func:`column_frame`. Columns named in ``keep`` (a group, a part of the table) are
carried along, and frequencies are then counted within them.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions import expressions as X
from tablelens.functions import types as ty
from tablelens.functions.types import ColumnInfo

#: Longest text, in bytes, that is grouped as it is.
HEAD = 64

COLUMN_FRAME_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("column_position", T.IntegerType(), False),
        T.StructField("storage_type", T.StringType(), False),
        T.StructField("type_family", T.StringType(), False),
    ]
)


def column_frame(spark: SparkSession, cols: list[ColumnInfo]) -> DataFrame:
    """One row per column, built from the schema (its size is the table's width)."""
    rows = {
        "column_name": pa.array([c.name for c in cols], pa.string()),
        "column_position": pa.array([c.position for c in cols], pa.int32()),
        "storage_type": pa.array([c.storage_type for c in cols], pa.string()),
        "type_family": pa.array([c.family for c in cols], pa.string()),
    }
    # From Arrow, as Spark keeps such a table in its plan and needs no Python to read it.
    return spark.createDataFrame(pa.table(rows), COLUMN_FRAME_SCHEMA)


def unpivot_values(df: DataFrame, values: dict[str, object], value_type: T.DataType, keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., column_name, v)``: one row per input row and named expression, by ``unpivot``.

    ``values`` maps each output column name to an expression of type ``value_type``. The columns
    in ``keep`` are carried along; their names must differ from those in ``values``.
    """
    if not values:
        none = [F.lit(None).cast("string").alias("column_name"), F.lit(None).cast(value_type).alias("v")]
        return df.select(*keep, *none).where(F.lit(False))
    wide = df.select(*keep, *[v.alias(name) for name, v in values.items()])
    return wide.unpivot(list(keep), [X.col(name) for name in values], "column_name", "v")


def numeric_long(df: DataFrame, cols: list[ColumnInfo]) -> DataFrame:
    """``(column_name, ikey, dkey, skey, x)`` for every present numeric value."""
    values = {}
    for c in cols:
        ikey, dkey, skey = X.exact_key(c.name, c.dtype)
        values[c.name] = F.struct(
            ikey.alias("ikey"), dkey.alias("dkey"), skey.alias("skey"), X.present_double(c.name, c.dtype).alias("x")
        )
    vtype = T.StructType(
        [
            T.StructField("ikey", T.LongType()),
            T.StructField("dkey", T.DoubleType()),
            T.StructField("skey", T.StringType()),
            T.StructField("x", T.DoubleType()),
        ]
    )
    long = unpivot_values(df, values, vtype)
    return long.select("column_name", "v.*").where(F.col("x").isNotNull())


def numeric_values_long(df: DataFrame, cols: list[ColumnInfo]) -> DataFrame:
    """``(column_name, x)`` for every present numeric value, as a double."""
    values = {c.name: X.present_double(c.name, c.dtype) for c in cols}
    long = unpivot_values(df, values, T.DoubleType())
    return long.select("column_name", F.col("v").alias("x")).where(F.col("x").isNotNull())


def categorical_long(df: DataFrame, cols: list[ColumnInfo], keep: Sequence[str] = ()) -> DataFrame:
    """``(column_name, value)`` for every present categorical value, as text."""
    values = {c.name: X.categorical_text(c.name, c.dtype) for c in cols}
    long = unpivot_values(df, values, T.StringType(), keep)
    return long.select(*keep, "column_name", F.col("v").alias("value")).where(F.col("value").isNotNull())


def temporal_long(df: DataFrame, cols: list[ColumnInfo], keep: Sequence[str] = ()) -> DataFrame:
    """``(column_name, t)`` for every present time value, as ``timestamp_ntz``."""
    values = {c.name: X.utc_wall_clock(c.name, c.dtype) for c in cols}
    long = unpivot_values(df, values, T.TimestampNTZType(), keep)
    return long.select(*keep, "column_name", F.col("v").alias("t")).where(F.col("t").isNotNull())


def numeric_freq(df: DataFrame, cols: list[ColumnInfo], keep: Sequence[str] = ()) -> DataFrame:
    """``(column_name, ikey, dkey, skey, x, cnt)``: one row per distinct present value.

    Columns are grouped by key type (integral and boolean as bigint, floating as double,
    decimal as text), so each aggregate hashes one plain key and the input is scanned
    once per key type, not once per column. The aggregation is partial on the map side:
    each task ships one row per distinct value it saw, so a value held by a third of
    all rows costs one row per task.
    """
    kinds = [
        ("ikey", T.LongType(), [c for c in cols if ty.is_integral(c.dtype) or ty.is_boolean(c.dtype)], 0),
        ("dkey", T.DoubleType(), [c for c in cols if ty.is_floating(c.dtype)], 1),
        ("skey", T.StringType(), [c for c in cols if ty.is_decimal(c.dtype)], 2),
    ]
    parts = []
    for key, key_type, members, idx in kinds:
        if not members:
            continue
        long = unpivot_values(df, {c.name: X.exact_key(c.name, c.dtype)[idx] for c in members}, key_type, keep)
        agg = long.where(F.col("v").isNotNull()).groupBy(*keep, "column_name", F.col("v").alias(key)).agg(
            F.count(F.lit(1)).alias("cnt")
        )
        parts.append(agg)
    if not parts:
        parts = [unpivot_values(df, {}, T.LongType(), keep).select(*keep, "column_name", F.col("v").alias("ikey"), F.col("v").alias("cnt"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    for key, key_type, _, _ in kinds:
        if key not in out.columns:
            out = out.withColumn(key, F.lit(None).cast(key_type))
    x = F.coalesce(F.col("ikey").cast("double"), F.col("dkey"), F.col("skey").cast("double"))
    return out.select(*keep, "column_name", "ikey", "dkey", "skey", x.alias("x"), "cnt")


def categorical_freq(df: DataFrame, cols: list[ColumnInfo], keep: Sequence[str] = ()) -> DataFrame:
    """``(column_name, value, cnt)``: one row per distinct present text value."""
    return categorical_long(df, cols, keep).groupBy(*keep, "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def text_key(value: Column) -> list[Column]:
    """Columns ``head`` and ``digest`` that stand for a text wherever only equality counts.

    Values of up to HEAD bytes are their own ``head``, with a NULL ``digest``. Longer ones are
    known by their first HEAD characters and 128 bits of their SHA-256, so that no long text is
    shuffled. Ordering by ``head``, NULL digests first, never puts a value before a smaller one.
    """
    short = F.octet_length(value) <= HEAD
    digest = F.substring(F.unhex(F.sha2(value, 256)), 1, 16)
    return [F.when(short, value).otherwise(F.left(value, F.lit(HEAD))).alias("head"), F.when(~short, digest).alias("digest")]


def text_freq(df: DataFrame, cols: list[ColumnInfo], keep: Sequence[str] = ()) -> DataFrame:
    """``(column_name, head, digest, cnt)``: one row per distinct present text, by :func:`text_key`."""
    keyed = categorical_long(df, cols, keep).select(*keep, "column_name", *text_key(F.col("value")))
    return keyed.groupBy(*keep, "column_name", "head", "digest").agg(F.count(F.lit(1)).alias("cnt"))


def temporal_freq(df: DataFrame, cols: list[ColumnInfo], keep: Sequence[str] = ()) -> DataFrame:
    """``(column_name, t, cnt)``: one row per distinct present time."""
    return temporal_long(df, cols, keep).groupBy(*keep, "column_name", "t").agg(F.count(F.lit(1)).alias("cnt"))

