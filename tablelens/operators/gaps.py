"""Find runs of days on which something that should report did not."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_days(seen: DataFrame, expected: DataFrame, key: str, first: datetime.date, last: datetime.date) -> DataFrame:
    """Unbroken runs of days without a row, for each ``key`` of ``expected``.

    ``seen`` has ``key`` and ``day``; repeated rows change nothing, and other keys are ignored.
    ``expected`` has ``key``, once each, and ``since``: its days run from ``since`` (``first``, if
    that is later or ``since`` is NULL) to ``last``. Returns ``key``, ``first_day``, ``last_day`` and ``day_count``.

    Days are reduced to one row for each key and day before they are shuffled, so a busy key
    costs no more than a quiet one, and a key has no more rows than the period has days.
    """
    begin = F.greatest(F.col("since"), F.lit(first))
    spans = expected.where(F.col(key).isNotNull()).select(key, begin.alias("begin")).where(F.col("begin") <= F.lit(last))
    days = seen.where(F.col("day").between(F.lit(first), F.lit(last))).select(key, "day").distinct()
    days = days.join(spans, key).where("day >= begin").select(key, "day")
    # A run lies between two days with rows; the days around the period stand in at its ends.
    edges = spans.select(key, F.explode(F.array(F.date_sub("begin", 1), F.date_add(F.lit(last), 1))).alias("day"))
    before = F.lag("day").over(Window.partitionBy(key).orderBy("day"))
    runs = days.unionByName(edges).withColumn("before", before).where(F.datediff("day", "before") > 1)
    return runs.select(
        key, F.date_add("before", 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"),
        (F.datediff("day", "before") - 1).alias("day_count"),
    )
