"""Find repeated records, and records that share a key but contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions import expressions as X
from tablelens.functions import types as ty
from tablelens.functions.digests import row_hash, same_text
from tablelens.operators import longform as LF
from tablelens.sources.checkpoint import reuse
from tablelens.sources.tables import write_table


def record_conflicts(df: DataFrame, key: str, review_path: str) -> DataFrame:
    """For each column but ``key``: how many keys have rows that disagree in it.

    Returns ``column_name``, ``repeated_rows`` (rows less different rows), ``repeated_keys`` (keys
    of two or more rows) and ``conflicting_keys`` (keys whose rows hold different values in the
    column, a missing one counting as a value). The first two are the same for all columns. Rows
    with a NULL key can repeat, but share no key.

    All rows of keys with different rows are written to ``review_path``. Only these are compared
    column by column: the whole table is shuffled as keys and row hashes, added up beforehand.
    """
    others = [c for c in ty.columns_of(df) if c.name != key]
    hashed = df.select(X.col(key).alias("k"), *row_hash(others))
    different = hashed.groupBy("k", "hash_a", "hash_b").agg(F.count("*").alias("n"))
    keys = reuse(different.groupBy("k").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).where("n > 1"))
    repeated_rows, repeated_keys = keys.agg(F.coalesce(F.sum(F.col("n") - F.col("kinds")), F.lit(0)), F.count("k")).first()
    at_odds = keys.where("kinds > 1 AND k IS NOT NULL").select(F.col("k").alias(key))
    review = write_table(df.join(at_odds, key, "left_semi").select(*map(X.col, df.columns)), review_path)

    marks = review.select(X.col(key).alias("k"), *[F.xxhash64(same_text(c)).alias(f"h{c.position}") for c in others])
    by_key = marks.groupBy("k").agg(*[(F.min(f"h{c.position}") != F.max(f"h{c.position}")).alias(f"h{c.position}") for c in others])
    counts = by_key.agg(*[F.count_if(f"h{c.position}").alias(str(c.position)) for c in others])
    long = LF.unpivot_values(counts, {str(c.position): X.col(str(c.position)) for c in others}, "bigint")
    named = long.select(F.col("column_name").cast("int").alias("column_position"), F.col("v").alias("conflicting_keys"))
    columns = LF.column_frame(df.sparkSession, others).join(named, "column_position")
    totals = [F.lit(repeated_rows).cast("bigint").alias("repeated_rows"), F.lit(repeated_keys).cast("bigint").alias("repeated_keys")]
    return columns.select("column_name", *totals, "conflicting_keys")
