"""Column facts in one scan, and the classifications built on them.

:func:`column_facts` runs a single aggregation over the table with one counter per
column and fact: rows, missing cells, fractional numeric values and text values that
contain an ordinal keyword. Each task ships one row of counters, so the cost is one
scan whatever the number of rows, and the width only adds counters.

From the facts follow the variable type of every column:

* numeric: ``numeric_empty`` with no present value, ``numeric_discrete`` when every
  present value is whole (booleans as 0/1), else ``numeric_continuous``;
* temporal columns: ``temporal``; arrays, maps, structs: ``unsupported``;
* text and binary (as lower-case hex): ``categorical_ordinal`` when some present value
  contains an ordinal keyword case-insensitively, else ``categorical_nominal``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions import expressions as X
from tablelens.functions import labels as L
from tablelens.functions import types as ty
from tablelens.functions.types import ColumnInfo
from tablelens.operators import longform as LF


def _facts_exprs(c: ColumnInfo, keywords: tuple[str, ...]) -> list[Column]:
    p = c.position
    out = [F.count_if(X.is_missing(c.name, c.dtype)).alias(f"_miss{p}")]
    if c.family == ty.NUMERIC and (ty.is_floating(c.dtype) or ty.is_decimal(c.dtype)):
        x = X.present_double(c.name, c.dtype)
        # A decimal is tested as it is: as a double it could lose its fraction.
        fractional = X.col(c.name) % 1 != 0 if ty.is_decimal(c.dtype) else L.is_fractional(x)
        out.append(F.count_if(x.isNotNull() & fractional).alias(f"_frac{p}"))
    if c.family == ty.CATEGORICAL and (ty.is_string(c.dtype) or ty.is_binary(c.dtype)):
        text = X.categorical_text(c.name, c.dtype)
        out.append(F.count_if(text.isNotNull() & L.ordinal_hit(text, keywords)).alias(f"_ord{p}"))
    return out


def column_facts(
    df: DataFrame, columns: list[str] | None = None, keywords: tuple[str, ...] = L.ORDINAL_KEYWORDS, by: Sequence[str] = ()
) -> DataFrame:
    """One row per column: position, storage type, family, row, missing and present
    counts, fractional count (numeric) and ordinal keyword hits (text).

    With ``by``, a row per group and column. All counts can be added up over parts of a table.
    """
    cols = ty.columns_of(df, columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += _facts_exprs(c, keywords)
    wide = df.groupBy(*by).agg(*aggs)
    present = set(wide.columns)

    def fact(prefix: str, c: ColumnInfo) -> Column:
        name = f"{prefix}{c.position}"
        return F.col(name) if name in present else F.lit(0).cast("bigint")

    entries = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.lit(c.position).cast("int").alias("column_position"),
                F.lit(c.storage_type).alias("storage_type"),
                F.lit(c.family).alias("type_family"),
                fact("_miss", c).alias("null_count"),
                fact("_frac", c).alias("fractional_count"),
                fact("_ord", c).alias("ordinal_hits"),
            )
            for c in cols
        ]
    )
    return wide.select(*by, F.col("_rows").alias("row_count"), F.inline(entries)).withColumn(
        "non_null_count", F.col("row_count") - F.col("null_count")
    )


def variable_type_expr() -> Column:
    """Variable type from the columns of :func:`column_facts`."""
    fam = F.col("type_family")
    return (
        F.when(fam == ty.NUMERIC, F.concat(F.lit("numeric_"), L.numeric_kind(F.col("non_null_count"), F.col("fractional_count"))))
        .when(fam == ty.TEMPORAL, F.lit("temporal"))
        .when(fam == ty.UNSUPPORTED, F.lit("unsupported"))
        .when(F.col("ordinal_hits") > 0, F.lit("categorical_ordinal"))
        .otherwise(F.lit("categorical_nominal"))
    )


def column_types(df: DataFrame) -> DataFrame:
    """Each column with its position, storage type and type family, from the schema alone."""
    cols = ty.columns_of(df)
    return LF.column_frame(df.sparkSession, cols).orderBy("column_position")


def variable_types(df: DataFrame, columns: list[str] | None = None, keywords: tuple[str, ...] = L.ORDINAL_KEYWORDS) -> DataFrame:
    """``column_name, column_position, variable_type`` for every column."""
    facts = column_facts(df, columns, keywords)
    return facts.select("column_name", "column_position", variable_type_expr().alias("variable_type")).orderBy(
        "column_position"
    )


def diagnose(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Variable type, rounded missing share and severity band per column, in one scan."""
    facts = column_facts(df, columns)
    pct = X.pct(F.col("null_count"), F.col("row_count"))
    return (
        facts.select(
            "column_name",
            "column_position",
            variable_type_expr().alias("variable_type"),
            "row_count",
            "null_count",
            pct.alias("null_pct"),
        )
        .withColumn("severity", L.severity(F.col("null_pct")))
        .orderBy("column_position")
    )


def ordinal_detection(df: DataFrame, keywords: tuple[str, ...] = L.ORDINAL_KEYWORDS) -> DataFrame:
    """Ordinal or nominal for every string and binary column, by the keyword rule."""
    cols = [c.name for c in ty.columns_of(df) if ty.is_string(c.dtype) or ty.is_binary(c.dtype)]
    if not cols:
        return variable_types(df).limit(0).select("column_name", "variable_type")
    return variable_types(df, cols, keywords).select("column_name", "variable_type")


def numeric_discreteness(df: DataFrame) -> DataFrame:
    """``column_name, non_null_count, numeric_kind`` (empty, discrete or continuous) per numeric column."""
    cols = [c.name for c in ty.numeric_columns(df)]
    facts = column_facts(df, cols)
    return facts.select(
        "column_name",
        "non_null_count",
        L.numeric_kind(F.col("non_null_count"), F.col("fractional_count")).alias("numeric_kind"),
        "column_position",
    ).orderBy("column_position").drop("column_position")
