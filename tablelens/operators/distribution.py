"""How values are distributed: histograms, text lengths and combinations of missing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions import expressions as X
from tablelens.functions import types as ty
from tablelens.functions.types import numeric_columns
from tablelens.operators import longform as LF
from tablelens.operators.numeric import freq_statistics, per_range
from tablelens.operators.quantiles import by_range, exact_quantiles

#: A run of characters without the Unicode property White_Space.
WORD = r"\P{IsWhite_Space}+"


def numeric_histogram(df: DataFrame, columns: list[str] | None = None, bins: int = 16) -> DataFrame:
    """Histograms with bins of equal width, and with bins between quantiles, per numeric column.

    Finite present values count. A bin takes values from ``lower`` up to but without ``upper``,
    the last one also the maximum. Equal edges count as one, so there may be fewer bins; a
    constant column has one bin, and a column without values has none. Values are binned in
    the frequency table, one row per distinct value, and never collected.
    """
    keys = ["column_name"]
    freq = LF.numeric_freq(df, numeric_columns(df, columns)).where(F.abs("x") < float("inf"))
    freq = by_range(freq.select("column_name", "x", "cnt"), keys)
    steps = range(bins + 1)
    at = exact_quantiles(freq, keys, probs={f"e{i}": i / bins for i in steps})
    least, most = F.col("e0"), F.col(f"e{bins}")
    width = [least + (most - least) * F.lit(float(i)) / F.lit(float(bins)) for i in steps]
    kinds = {"width": width, "quantile": [F.col(f"e{i}") for i in steps]}
    made = [F.struct(F.lit(kind).alias("kind"), F.array_distinct(F.array(*e)).alias("edges")) for kind, e in kinds.items()]
    edges = at.select("column_name", F.inline(F.array(*made)))
    edges = edges.withColumn("edges", F.when(F.size("edges") > 1, F.col("edges")).otherwise(F.array_repeat(F.col("edges")[0], 2)))

    inner = F.slice("edges", 2, F.size("edges") - 2)
    binned = per_range(freq, edges, keys).withColumn("bin", F.size(F.filter(inner, lambda e: e <= F.col("x"))))
    counts = binned.groupBy("column_name", "kind", "bin").agg(F.sum("cnt").alias("count"))
    every = edges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.size("edges") - 2)))
    return every.join(counts, ["column_name", "kind", "bin"], "left").select(
        "column_name",
        "kind",
        "bin",
        F.get("edges", F.col("bin")).alias("lower"),
        F.get("edges", F.col("bin") + 1).alias("upper"),
        F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
    )


def text_lengths(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Length statistics of each string column, in characters and in words.

    Characters are code points, blanks included; words are runs without white space. NULL has
    no length. Only the counts of different lengths are shuffled, never the texts.
    """
    cols = [c for c in ty.columns_of(df, columns) if ty.is_string(c.dtype)]
    units = ["characters", "words"]
    sizes = {
        c.name: F.when(X.col(c.name).isNotNull(), F.array(F.length(X.col(c.name)), F.regexp_count(X.col(c.name), F.lit(WORD))))
        for c in cols
    }
    long = LF.unpivot_values(df, sizes, T.ArrayType(T.IntegerType())).select("column_name", F.posexplode("v"))
    unit = F.get(F.array(*[F.lit(u) for u in units]), F.col("pos")).alias("unit")
    keys = ["column_name", "unit"]
    freq = long.groupBy("column_name", unit, F.col("col").cast("double").alias("x")).agg(F.count("*").alias("cnt"))
    stats = freq_statistics(by_range(freq, keys), keys)
    base = LF.column_frame(df.sparkSession, cols).withColumn("unit", F.explode(F.array(*[F.lit(u) for u in units])))
    rounded = {"q1": "q1", "median": "median", "mean": "_mean", "q3": "q3", "stddev": "_std"}
    out = base.join(stats, keys, "left").select(
        *keys,
        F.coalesce("non_null_count", F.lit(0).cast("bigint")).alias("non_null_count"),
        F.col("_min").cast("bigint").alias("min_length"),
        F.col("_max").cast("bigint").alias("max_length"),
        *[X.round_half_even(F.col(c), 4).alias(name) for name, c in rounded.items()],
    )
    return out.select(*keys, "non_null_count", "min_length", "q1", "median", "mean", "q3", "max_length", "stddev")


def missing_patterns(df: DataFrame) -> DataFrame:
    """Each set of columns that are missing together in some row, with its number of rows.

    ``missing_columns`` joins their names in schema order by a comma; it is empty for rows
    with nothing missing. A row counts for its exact set only.
    """
    names = [F.when(X.is_missing(c.name, c.dtype), F.lit(c.name)) for c in ty.columns_of(df)]
    gone = F.array_compact(F.array(*names))
    sets = df.select(F.array_join(gone, ",").alias("missing_columns"), F.size(gone).alias("missing_count"))
    counts = sets.groupBy("missing_columns", "missing_count").agg(F.count("*").alias("row_count"))
    return counts.withColumn("row_pct", X.pct(F.col("row_count"), F.lit(df.count())))
