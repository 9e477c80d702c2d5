"""Connected components of a link table, by joins and aggregates alone."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.sources.checkpoint import reuse


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id can reach.

    ``links`` has long columns ``a`` and ``b``; loops, repeats and nulls do no harm.
    Returns ``id`` and ``component``, one row for each id with a link to another one.

    Every turn hangs each node's larger neighbours, then its smaller ones, on the least
    node next to it, until all that is left are stars; the number of turns grows with the
    logarithm of the longest chain. Each turn's links are checkpointed, so a lost executor
    costs one turn at most.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = reuse(links.where("a <> b").select(low, high).distinct())
    while True:
        both = edges.select(F.col("low").alias("u"), F.col("high").alias("v")).unionAll(edges.select("high", "low"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("m").alias("low"), F.col("v").alias("high"))
        larger = larger.distinct()
        root = larger.groupBy("high").agg(F.min("low").alias("m"))
        moved = larger.join(root, "high")
        smaller = moved.select(F.col("m").alias("low"), F.col("low").alias("high")).where("low <> high")
        after = reuse(smaller.unionAll(root.select(F.col("m").alias("low"), "high")).distinct())
        if _state(after) == _state(edges):
            break
        edges = after
    return after.groupBy("high").agg(F.min("low").alias("component")).withColumnRenamed("high", "id").unionAll(
        after.select("low", "low").distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free checksum of a link table."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(low, high))")).first())


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """Links that join items 0 to ``count`` - 1 as all their links would.

    ``linked(i, others)`` tells which of ``others`` link with i. Each item is compared only
    with items that no chain of links has reached yet, so a group in which all are alike
    takes one comparison an item, not one a pair. Returns (item, items found from it).
    """
    found, rest = [], np.arange(count)
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            item = queue.pop()
            hit = linked(item, rest)
            if hit.any():
                found.append((item, rest[hit]))
                queue.extend(rest[hit].tolist())
                rest = rest[~hit]
    return found
