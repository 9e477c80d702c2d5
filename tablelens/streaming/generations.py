"""Counts collected batch by batch, in files that are merged as they grow in number.

Every batch of a stream adds a table of counts as generation 0. Sixteen neighbours of one
generation are merged into one of the next. So after n batches the current counts are spread over
at most 15 tables for each generation, of which there are about log16(n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.streaming.source import read_or_empty

#: Tables of one generation that are merged into one of the next.
MERGED = 16


class CountGenerations:
    """Counts ``cnt`` per key, stored under ``path``; the other columns are the key.

    A batch that is repeated after a stop writes the same tables again, so nothing counts twice.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Store the counts of batch ``batch_id``; batches are numbered from 0 without gaps."""
        counts.write.mode("overwrite").parquet(self._table(0, batch_id))
        generation, number = 0, batch_id
        while number % MERGED == MERGED - 1:
            first = number - MERGED + 1
            whole = self._summed([self._table(generation, n) for n in range(first, number + 1)])
            generation, number = generation + 1, number // MERGED
            whole.write.mode("overwrite").parquet(self._table(generation, number))
        # Written last: a reader sees a batch only when all its tables exist.
        self.spark.range(batch_id, batch_id + 1).write.mode("overwrite").parquet(f"{self.path}/latest")

    def tables(self) -> list[str]:
        """The tables that together hold all counts."""
        latest = read_or_empty(self.spark, f"{self.path}/latest", "id bigint").agg(F.max("id")).first()[0]
        left, generation, found = (latest + 1 if latest is not None else 0), 0, []
        while left:
            # What is left over by merging is still read from its own generation.
            found += [self._table(generation, n) for n in range(left - left % MERGED, left)]
            left, generation = left // MERGED, generation + 1
        return found

    def read(self) -> DataFrame:
        """The current count of every key."""
        tables = self.tables()
        return self._summed(tables) if tables else self.spark.createDataFrame([], self.schema)

    def _table(self, generation: int, number: int) -> str:
        return f"{self.path}/generation-{generation}/{number}"

    def _summed(self, tables: list[str]) -> DataFrame:
        counts = self.spark.read.schema(self.schema).parquet(*tables)
        return counts.groupBy(*[name for name in counts.columns if name != "cnt"]).agg(F.sum("cnt").alias("cnt"))
