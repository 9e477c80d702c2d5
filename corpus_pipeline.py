"""Turn raw documents into packed training sequences.

``STAGES`` names the steps in order. Each is a function of ``(spark, docs, sf_dir)`` that
returns a DataFrame; each result is written as Parquet and read again as the next step's
``docs``. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.language import fit_language_model, identify_language
from tablelens.llm.mixing import mixing_rates, reachable_targets, take_at_rates, word_count
from tablelens.llm.packing import pack_sequences
from tablelens.llm.passages import remove_repeated_passages
from tablelens.llm.queries import LANGUAGE_TARGETS, packing_rows
from tablelens.llm.shingles import similar_text_groups
from tablelens.sources.checkpoint import require_checkpoint_dir, reuse

#: Columns of ``documents`` that the stages read.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: Times that mixing may grow the corpus, in words.
MOST_GROWTH = 2.0


def own_columns_aside(stage: Callable) -> Callable:
    """Keep a stage from touching columns of ``docs`` beyond COLUMNS, whatever their names."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [name if name in COLUMNS else f"own_column_{i}" for i, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).toDF(*docs.columns)

    return run_stage


@own_columns_aside
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the model rejects, and those without any letter."""
    named = identify_language(docs, fit_language_model(docs))
    return named.where("accepted").select(*docs.columns)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Keep the longest text of each ``doc_id``, and one row of each text without an id.

    Adds ``node``, the id or, for want of one, a number above 2 ** 62 made from the text.
    """
    made = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    docs = docs.withColumn("node", F.coalesce(F.col("doc_id").cast("long"), made))
    again = docs.groupBy("node").agg(F.count("*").alias("rows")).where("rows > 1").select("node")
    again = reuse(again)
    if again.isEmpty():
        return docs
    names = [name for name in docs.columns if name != "node"]
    longest = F.max(F.struct(F.length("text").alias("size"), F.struct(*names).alias("row")))
    first = docs.join(again, "node", "left_semi").groupBy("node").agg(longest.alias("best"))
    return reuse(docs.join(again, "node", "left_anti").select(*names, "node").unionAll(first.select("best.row.*", "node")))


@own_columns_aside
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that of smallest id, in a single row.

    Documents without an id take part, and stay if no document with an id is like them.
    """
    single = one_row_per_id(docs)
    groups = similar_text_groups(single, size=5, percent=80, id_column="node")
    kept = groups.where("node = component_id").select("node")
    return single.join(kept, "node", "left_semi").select(*docs.columns)


@own_columns_aside
def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere; documents left empty go."""
    cut = remove_repeated_passages(docs, window=35)
    cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cut.where("n_removed < n_words or n_words = 0").select(*docs.columns)


@own_columns_aside
def language_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents at rates that bring languages to their target shares of words.

    Every document is taken at least once. Where that would make the corpus grow more than
    ``MOST_GROWTH`` times, the targets move towards the present shares. Languages without a
    target keep the share they have.
    """
    has_target = F.coalesce(F.col("lang").isin(*LANGUAGE_TARGETS), F.lit(True))
    words = docs.where(F.col("lang").isin(*LANGUAGE_TARGETS)).groupBy("lang").agg(F.sum(word_count(F.col("text"))).alias("n"))
    # Some room below the limit spares the rates from being cut off there.
    targets = reachable_targets({row["lang"]: row["n"] for row in words.collect()}, LANGUAGE_TARGETS, 0.9 * MOST_GROWTH)
    if not targets:
        return docs
    mixed = docs.where(has_target)
    rates = reuse(mixing_rates(mixed, mixed, targets, domain="lang", least=1 / MOST_GROWTH).select("doc_id", "rate"))
    lowest = rates.agg(F.min("rate")).first()[0]
    others = docs.where(~has_target).select("doc_id", F.lit(1.0).alias("rate"))
    return take_at_rates(docs, rates.unionAll(others).withColumn("rate", F.greatest(F.col("rate") / lowest, F.lit(1.0))))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place each document in a training sequence of 2048 words."""
    return pack_sequences(packing_rows(docs, F.xxhash64(F.lower("text"))), capacity=2048)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("passages", fresh_passages),
    ("mix", language_mix),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Results between stages go to a new folder under ``spark.checkpoint.dir``.
    """
    folder = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
