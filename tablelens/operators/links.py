"""Find columns that link tables: those that hold the same values.

All columns of one kind share one table with a row for each distinct value, which tells in which
columns it occurs and how often. Values with the same set of columns are then added up, and every
pair of columns is read off these few sums. So the cost is one shuffle for integers and one for
texts, not a join for each pair.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions import expressions as X
from tablelens.functions import types as ty
from tablelens.operators import longform as LF


LINKS = """from_table string, from_column string, to_table string, to_column string,
    from_values bigint, shared_values bigint, shared_pct double, orphan_rows bigint"""


def table_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each ordered pair of columns of different ``tables`` that share a value.

    Integers of any width compare by value and strings exactly; NULL matches nothing. Per pair:
    ``from_values`` (different values of the first column), ``shared_values`` (those that the
    second has too) with their share, and ``orphan_rows`` (rows of the first table whose value the
    second column lacks).
    """
    pairs = [
        _links(tables, ty.is_integral, T.LongType(), ["v"]),
        _links(tables, ty.is_string, T.StringType(), ["head", "digest"]),
    ]
    return pairs[0].unionByName(pairs[1])


def _links(tables: Mapping[str, DataFrame], holds, kind: T.DataType, key: list[str]) -> DataFrame:
    names, long = [], None
    for table, df in tables.items():
        columns = [c for c in ty.columns_of(df) if holds(c.dtype)]
        values = {str(len(names) + i): X.col(c.name).cast(kind) for i, c in enumerate(columns)}
        names += [(table, c.name) for c in columns]
        rows = LF.unpivot_values(df, values, kind).where("v IS NOT NULL")
        rows = rows.select(F.col("column_name").cast("int").alias("c"), *(["v"] if key == ["v"] else LF.text_key(F.col("v"))))
        long = rows if long is None else long.unionAll(rows)

    if not names:
        return next(iter(tables.values())).sparkSession.createDataFrame([], LINKS)
    columns = range(len(names))
    by_value = long.groupBy(*key).agg(*[F.expr(f"count_if(c = {i})").alias(f"n{i}") for i in columns])
    held = F.expr("array(" + ", ".join(f"n{i} > 0" for i in columns) + ")")
    patterns = by_value.groupBy(held.alias("held")).agg(
        F.count(F.lit(1)).alias("values"), *[F.expr(f"sum(n{i})").alias(f"n{i}") for i in columns]
    )
    rows = F.expr("array(" + ", ".join(f"n{i}" for i in columns) + ")")
    one = patterns.select("held", "values", F.posexplode(rows).alias("i", "rows")).where("rows > 0")
    two = one.select("i", "values", "rows", F.posexplode("held").alias("j", "both"))

    side = {
        "i": F.array(*[F.struct(F.lit(t).alias("from_table"), F.lit(c).alias("from_column")) for t, c in names]),
        "j": F.array(*[F.struct(F.lit(t).alias("to_table"), F.lit(c).alias("to_column")) for t, c in names]),
    }
    counts = two.groupBy("i", "j").agg(
        F.sum("values").alias("from_values"),
        F.sum(F.when(F.col("both"), F.col("values")).otherwise(0)).alias("shared_values"),
        F.sum(F.when(F.col("both"), 0).otherwise(F.col("rows"))).alias("orphan_rows"),
    )
    named = counts.where("shared_values > 0").select("*", *[F.element_at(array, F.col(x) + 1).alias(f"{x}_name") for x, array in side.items()])
    return named.select("i_name.*", "j_name.*", "from_values", "shared_values", "orphan_rows").where("from_table != to_table").select(
        "from_table", "from_column", "to_table", "to_column", "from_values", "shared_values",
        X.pct(F.col("shared_values"), F.col("from_values")).alias("shared_pct"), "orphan_rows",
    )
