"""Audit how text filters interact: what each removes, depending on the filters before it.

A document's failures form a bit mask, so a corpus comes down to a few counts for each part:
one for every mask that occurs. From these counts every order of the filters is priced
without reading a text again.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANKS = r"[\x20\x09-\x0D]+"


def quality_failures(text: Column) -> dict[str, Column]:
    """Whether a text (null: empty) fails each of four rules; words are set apart by ASCII blanks.

    A: under 50 words; B: fewer than 65 different words in 100; C: more than 5 capitals A to Z
    in 100 characters; D: holds one of ``# $ % & * |``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _BLANKS), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 65 * F.size(words).cast("long"),
        "C": 100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def document_failures(documents: DataFrame) -> DataFrame:
    """Failures of each document: ``(doc_id, source, A, B, C, D, E)``.

    A to D are those of :func:`quality_failures`. E marks a text that some smaller ``doc_id``
    has as well, null counting as the empty text. Rows that share the smallest id all pass E;
    rows without an id pass it and make no other row fail. Texts are compared by SHA-256.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    rows = documents.select("doc_id", "source", digest, *[fails.alias(name) for name, fails in quality_failures(text).items()])
    # Joined on digest and id together, so many copies of one text are no hot key.
    first = documents.select("doc_id", digest).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    first = first.where("doc_id is not null").withColumn("is_first", F.lit(True))
    again = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return rows.join(first, ["digest", "doc_id"], "left").select("doc_id", "source", *"ABCD", again.alias("E"))


def audit_filters(rows: DataFrame, filters: Mapping[str, Column], part: Column, marks: Mapping[str, Column]) -> DataFrame:
    """Price every order of ``filters`` within each ``part`` of ``rows``.

    ``filters`` maps names to conditions under which a row is removed, ``marks`` names to
    conditions whose removed rows are counted as ``<name>_lost``; a null condition is false, a
    null part the empty string. ``rows`` may have a column ``row_count`` that says how many
    rows each stands for.

    Returns, for each part, order (``filter_order``, the names joined) and ``step`` (from 1):
    ``filter``, the rows ``kept`` after it, ``removed`` by it, ``redundant`` (failing it but
    removed earlier), ``unique_fails`` (failing it only), ``shapley`` (removed by it, summed
    over all orders) and the marks. All n! orders are listed, so this suits up to seven
    filters. Parts without rows, as in an empty table, do not appear.
    """
    names, lost = list(filters), [f"{name}_lost" for name in marks]
    weight = F.col("row_count") if "row_count" in rows.columns else F.lit(1)
    mask = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())), F.lit(0))
    cells = rows.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"),
        weight.cast("long").alias("rows"),
        *[F.when(held, weight).otherwise(0).cast("long").alias(name) for name, held in zip(lost, marks.values())],
    )
    cells = cells.groupBy("part", "mask").agg(*[F.sum(name).alias(name) for name in ["rows", *lost]])

    bits = np.array(list(permutations(range(len(names)))))
    after = np.cumsum(1 << bits, axis=1)
    before = (after - (1 << bits)).ravel()
    after, bit = after.ravel(), bits.ravel()
    orders = np.repeat(["".join(names[b] for b in order) for order in bits], len(names))
    everything = (1 << len(names)) - 1

    def price(part_cells: pd.DataFrame) -> pd.DataFrame:
        left = survivors(part_cells["mask"].to_numpy(), part_cells[["rows", *lost]].to_numpy(), len(names))
        gone = left[before] - left[after]
        removed = gone[:, 0]
        shapley = np.zeros(len(names), np.int64)
        np.add.at(shapley, bit, removed)
        out = {
            "part": part_cells["part"].iloc[0],
            "filter_order": orders,
            "step": np.tile(np.arange(1, len(names) + 1), len(bits)),
            "filter": np.array(names)[bit],
            "kept": left[after, 0],
            "removed": removed,
            "redundant": left[0, 0] - left[1 << bit, 0] - removed,
            "unique_fails": left[everything ^ (1 << bit), 0] - left[everything, 0],
            **{name: gone[:, 1 + i] for i, name in enumerate(lost)},
            "shapley": shapley[bit],
        }
        return pd.DataFrame(out)

    counts = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    schema = "part string, filter_order string, step int, filter string, " + ", ".join(f"`{name}` long" for name in counts)
    return cells.groupBy("part").applyInPandas(price, schema)


def survivors(masks: np.ndarray, weights: np.ndarray, filters: int) -> np.ndarray:
    """Summed weights of the cells that pass each subset of the filters.

    ``masks`` holds each cell's failures as bits. The subsets are walked in Gray-code order, so
    that one filter is switched on or off at a time: each cell counts the active filters that
    it fails, and leaves or rejoins the running total when that counter leaves or reaches zero.
    """
    active = np.zeros(len(masks), np.int64)
    running = weights.sum(axis=0)
    out = np.empty((1 << filters, weights.shape[1]), np.int64)
    out[0] = running
    subset = 0
    for turn in range(1, 1 << filters):
        bit = turn & -turn
        subset ^= bit
        failing = (masks & bit) > 0
        if subset & bit:
            running = running - weights[failing & (active == 0)].sum(axis=0)
            active[failing] += 1
        else:
            active[failing] -= 1
            running = running + weights[failing & (active == 0)].sum(axis=0)
        out[subset] = running
    return out
