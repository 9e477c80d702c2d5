"""Jobs that check and clean a retail chain's deliveries before anyone analyses them.

Each takes a Spark session and the folder holding the tables. Tables that a job writes beside its
result lie in the job's folder (:func:`tablelens.sources.tables.job_folder`); a rerun replaces them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions import types as ty
from tablelens.operators.conflicts import record_conflicts as conflicts
from tablelens.operators.gaps import missing_days
from tablelens.operators.rules import broken_rules, learn_rules
from tablelens.operators.variants import WHITE_SPACE, plain_forms
from tablelens.plans.retail import RETAIL_TABLES
from tablelens.sources.tables import job_folder, read_table, write_table

SATISFACTION = ["very poor", "poor", "fair", "good", "excellent"]
#: Times that tills record for want of a real one.
PLACEHOLDER_TIMES = ["1970-01-01 00:00:00", "2099-12-31 00:00:00"]


def record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and contradictory records of the four tables, by column.

    Writes all rows of contradictory keys to the folder ``review``, a table for each input table.
    """
    folder, out = job_folder(spark, "record_conflicts", data_dir), None
    for name in RETAIL_TABLES:
        df = read_table(spark, data_dir, name)
        part = conflicts(df, df.columns[0], f"{folder}/review/{name}").select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def missing_store_days(
    spark: SparkSession, data_dir: str, first: datetime.date = datetime.date(2024, 1, 1), last: datetime.date = datetime.date(2025, 12, 31)
) -> DataFrame:
    """Runs of days from ``first`` to ``last`` on which an open store delivered no purchase."""
    sold = read_table(spark, data_dir, "purchases").select("store_id", F.col("purchased_at").cast("date").alias("day"))
    stores = read_table(spark, data_dir, "stores").select("store_id", F.col("opened_on").alias("since"))
    return missing_days(sold, stores, "store_id", first, last)


def validate_delivery(spark: SparkSession, data_dir: str, since: str = "2025-01-01 00:00:00 UTC") -> DataFrame:
    """Check purchases recorded from ``since`` on against rules learnt from those before.

    Returns each rule with the number of rows that break it. Such rows are written to the folder
    ``quarantine``, with the rules in ``broken_rules``, and all other new rows to ``accepted``.
    """
    purchases = read_table(spark, data_dir, "purchases")
    earlier = F.coalesce(F.col("recorded_at") < F.lit(since).cast("timestamp"), F.lit(False))
    rules = learn_rules(purchases.where(earlier))
    checked = purchases.where(~earlier).withColumn("broken_rules", broken_rules(rules))
    folder = job_folder(spark, "validate_delivery", data_dir, since)
    write_table(checked.where(F.size("broken_rules") == 0).drop("broken_rules"), f"{folder}/accepted")
    quarantine = write_table(checked.where(F.size("broken_rules") > 0), f"{folder}/quarantine")

    counts = quarantine.select(F.explode("broken_rules").alias("r")).groupBy("r.column_name", "r.rule").agg(F.count("*").alias("broken_rows"))
    schema = "column_name string, rule string, lower double, upper double"
    listed = spark.createDataFrame([(r.column_name, r.kind, r.lower, r.upper) for r in rules], schema)
    return listed.join(counts, ["column_name", "rule"], "left").fillna(0, ["broken_rows"])


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each purchase: its latest version, with placeholders missing and labels unified.

    The result is written to the folder ``state=current``. Versions that a later one replaced are
    kept as recorded in ``state=replaced``, each once.
    """
    purchases = read_table(spark, data_dir, "purchases")
    newest = Window.partitionBy("purchase_id").orderBy(F.desc("recorded_at"))
    versions = purchases.withColumns({"version": F.row_number().over(newest), "later": F.lag("recorded_at").over(newest)})
    # Rows of one purchase and one time are copies.
    versions = versions.where("version = 1 OR NOT recorded_at <=> later")

    products = read_table(spark, data_dir, "products").select("product_id", F.col("category").alias("product_category"))
    # Spellings are few; their forms are computed once each.
    spellings = purchases.select("satisfaction").distinct().select("satisfaction", plain_forms("satisfaction").alias("label"))
    spellings = spellings.where(F.col("label").isin(SATISFACTION))
    # Dealt by satisfaction, all purchases without an answer would meet in one task.
    joined = versions.join(products, "product_id", "left").join(F.broadcast(spellings), "satisfaction", "left")

    blanks = WHITE_SPACE.pattern
    recorded = F.regexp_replace(F.lower("category"), f"^{blanks}|{blanks}$", "")
    sold_at = F.when(~F.col("purchased_at").isin([F.lit(t).cast("timestamp_ntz") for t in PLACEHOLDER_TIMES]), F.col("purchased_at"))
    clean = {
        "store_id": F.nullif(F.col("store_id"), F.lit(0)),
        "price": F.when(~F.isnan("price"), F.col("price")),
        "purchased_at": sold_at,
        "purchase_date": sold_at.cast("date"),
        "category": F.coalesce("product_category", F.nullif(recorded, F.lit(""))),
        "payment": F.lower("payment"),
        "satisfaction": F.col("label"),
    }
    current = F.col("version") == 1
    columns = [F.when(current, clean[c.name]).otherwise(F.col(c.name)).alias(c.name) if c.name in clean else F.col(c.name) for c in ty.columns_of(purchases)]
    state = F.when(current, "current").otherwise("replaced").alias("state")
    folder = job_folder(spark, "clean_purchases", data_dir)
    joined.select(*columns, state).write.mode("overwrite").partitionBy("state").parquet(folder)
    return spark.read.schema(purchases.schema).parquet(f"{folder}/state=current")
