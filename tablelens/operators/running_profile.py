"""Column profiles of groups that follow each other, each with all the groups before it.

Every value of a group is read a fixed number of times, however many groups follow. It carries its
running total, the rows that hold it in its own group and all before. Running totals only grow,
so the most frequent values up to a group are those whose total reached the highest one so far.

What is carried on to all later groups is small: a row for each group and column, and one for
each group and block of neighbouring values. Quantile ranks and outlier fences are first placed
by these blocks; only the block that holds one is read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.grouped_profile import FACTS, GROUP, Partial, profile_rows
from tablelens.operators.numeric import fences_from_quartiles, moments_from_sums
from tablelens.operators.quantiles import QUARTILES, RANGE, interpolated, rank_columns, up_to_here, values_at_ranks
from tablelens.sources.checkpoint import reuse

#: Rows of a frequency table in one block of neighbouring values.
BLOCK_ROWS = 1 << 13
#: The group up to which rows count.
_UPTO = "_upto"
_KEYS = [_UPTO, "column_name"]


def running_profile(parts: Partial, groups: DataFrame) -> DataFrame:
    """Profile rows ``(GROUP, FIELDS...)`` for each of ``groups``, over its rows and all earlier ones.

    ``parts`` has one row per group, column and value; ``groups`` is the column GROUP, without NULL.
    """
    upto = groups.select(F.col(GROUP).alias(_UPTO))
    facts = _carried(parts.facts, upto).groupBy(*_KEYS, "column_position", "storage_type", "type_family")
    tables = [
        facts.agg(*[F.sum(name).alias(name) for name in FACTS]),
        _statistics(parts.numbers, upto),
        _tops(parts.texts, "value", upto),
        _tops(parts.times, "t", upto, F.min("t").alias("min_time"), F.max("t").alias("max_time")),
    ]
    return profile_rows(*[table.withColumnRenamed(_UPTO, GROUP) for table in tables])


def _carried(table: DataFrame, upto: DataFrame) -> DataFrame:
    """Each row once for its own group and every later one in ``upto``."""
    return table.join(F.broadcast(upto), F.col(GROUP) <= F.col(_UPTO))


def _running_total(value: str) -> Column:
    return F.sum("cnt").over(up_to_here(["column_name", value], GROUP))


def _tops(freq: DataFrame, value: str, upto: DataFrame, *ends: Column) -> DataFrame:
    """The value held by most rows (the smallest on ties), its count and the number of values."""
    best = F.min(F.struct((-F.col("total")).alias("neg"), F.col(value).alias("top"))).alias("best")
    first_seen = F.count_if(F.col("total") == F.col("cnt")).alias("distinct_count")
    each = freq.withColumn("total", _running_total(value)).groupBy(GROUP, "column_name").agg(best, first_seen, *ends)
    outer = [F.min("min_time").alias("min_time"), F.max("max_time").alias("max_time")] if ends else []
    tops = _carried(each, upto).groupBy(*_KEYS).agg(F.min("best").alias("best"), F.sum("distinct_count").alias("distinct_count"), *outer)
    return tops.select("*", F.col("best.top").alias("top"), (-F.col("best.neg")).alias("top_count")).drop("best")


def _statistics(numbers: DataFrame, upto: DataFrame) -> DataFrame:
    """Every numeric statistic of a profile, unrounded."""
    in_order = numbers.withColumn("total", _running_total("x")).repartitionByRange("column_name", "x").sortWithinPartitions("column_name", "x")
    # Row numbers grow with the values, within a task and from one to the next.
    freq = reuse(in_order.withColumn(RANGE, F.expr(f"monotonically_increasing_id() div {BLOCK_ROWS}")))
    blocks = reuse(freq.groupBy(GROUP, "column_name", RANGE).agg(
        F.sum("cnt").alias("n"),
        F.count_if(F.col("total") == F.col("cnt")).alias("new"),
        F.sum(F.col("cnt") * F.col("x")).alias("sum"),
        F.min("x").alias("least"),
        F.max("x").alias("most"),
        F.max("total").alias("top"),
    ))
    found = reuse(_moments(freq, blocks, upto))
    placed = _carried(blocks, upto).groupBy(*_KEYS, RANGE).agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"))
    placed = reuse(placed.withColumn("_before", F.sum("n").over(up_to_here(_KEYS, RANGE)) - F.col("n")))
    found = reuse(fences_from_quartiles(found.join(_quartiles(freq, placed, found), _KEYS)))
    return found.join(_outlier_counts(freq, placed, found), _KEYS, "left")


def _moments(freq: DataFrame, blocks: DataFrame, upto: DataFrame) -> DataFrame:
    """Counts, extremes, modes, mean, spread and shape."""
    each = blocks.groupBy(GROUP, "column_name").agg(
        *[F.sum(name).alias(name) for name in ("n", "new", "sum")],
        F.min("least").alias("least"), F.max("most").alias("most"), F.max("top").alias("top"),
    )
    each = each.withColumn("own_mean", F.col("sum") / F.col("n"))
    d = F.col("x") - F.col("own_mean")
    powers = freq.join(F.broadcast(each.select(GROUP, "column_name", "own_mean", "top")), [GROUP, "column_name"]).groupBy(GROUP, "column_name").agg(
        F.sum(F.col("cnt") * d).alias("p1"),
        F.sum(F.col("cnt") * d * d).alias("p2"),
        F.sum(F.col("cnt") * d * d * d).alias("p3"),
        F.sum(F.col("cnt") * d * d * d * d).alias("p4"),
        F.count_if(F.col("total") == F.col("top")).alias("at_top"),
    )
    whole = Window.partitionBy(*_KEYS)
    carried = _carried(each.join(powers, [GROUP, "column_name"]), upto).withColumns({
        "_mean": F.sum("sum").over(whole) / F.sum("n").over(whole),
        "highest": F.max("top").over(whole),
    })
    # Distances from a group's own mean become distances from the common one. Means are rounded, so
    # the distances from a group's own (p1) do not quite sum to zero.
    n, p1, p2, p3, p4 = (F.col(name) for name in ("n", "p1", "p2", "p3", "p4"))
    m = F.col("own_mean") - F.col("_mean")
    sums = carried.groupBy(*_KEYS).agg(
        F.sum("n").alias("non_null_count"),
        F.sum("new").alias("distinct_count"),
        F.min("least").alias("_min"),
        F.max("most").alias("_max"),
        F.max("_mean").alias("_mean"),
        F.sum(F.when(F.col("top") == F.col("highest"), F.col("at_top")).otherwise(0)).alias("mode_count"),
        F.sum(p2 + 2 * m * p1 + n * m * m).alias("_s2"),
        F.sum(p3 + 3 * m * p2 + 3 * m * m * p1 + n * m * m * m).alias("_s3"),
        F.sum(p4 + 4 * m * p3 + 6 * m * m * p2 + 4 * m * m * m * p1 + n * m * m * m * m).alias("_s4"),
    )
    return sums.select(*_KEYS, "non_null_count", "distinct_count", "_min", "_max", "mode_count", *moments_from_sums())


def _rows_of(freq: DataFrame, blocks: DataFrame) -> DataFrame:
    """The rows of a few blocks, each with the columns of its block."""
    return freq.join(F.broadcast(blocks), ["column_name", RANGE]).where(F.col(GROUP) <= F.col(_UPTO))


def _quartiles(freq: DataFrame, placed: DataFrame, found: DataFrame) -> DataFrame:
    ranks = rank_columns(F.col("non_null_count"), QUARTILES)
    ranked = placed.join(F.broadcast(found.select(*_KEYS, *[rank.alias(name) for name, rank in ranks.items()])), _KEYS)
    held = [F.col(name).between(F.col("_before"), F.col("_before") + F.col("n") - 1) for name in ranks if not name.startswith("_fr_")]
    rows = _rows_of(freq, ranked.where(reduce(Column.__or__, held)))
    ordered = rows.withColumn("_end", F.col("_before") + F.sum("cnt").over(up_to_here([*_KEYS, RANGE], "x")))
    picked = ordered.groupBy(*_KEYS).agg(*values_at_ranks("x", "cnt", QUARTILES))
    return picked.select(*_KEYS, *[interpolated(name).alias(name) for name in QUARTILES])


def _outlier_counts(freq: DataFrame, placed: DataFrame, fences: DataFrame) -> DataFrame:
    """Number of values strictly outside the fences."""
    low, high, least, most, x = (F.col(name) for name in ("lower_fence", "upper_fence", "least", "most", "x"))
    fenced = placed.join(F.broadcast(fences.select(*_KEYS, "lower_fence", "upper_fence")), _KEYS)
    outside = fenced.where((most < low) | (least > high)).select(*_KEYS, "n")
    cut = fenced.where(((least < low) & (most >= low)) | ((most > high) & (least <= high)))
    rows = _rows_of(freq, cut).where((x < low) | (x > high)).select(*_KEYS, F.col("cnt").alias("n"))
    return outside.unionAll(rows).groupBy(*_KEYS).agg(F.sum("n").alias("outlier_count"))
