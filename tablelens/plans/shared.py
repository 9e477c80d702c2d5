"""Profiling jobs over the order, line-item, event, document and catalogue tables.

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame, like the jobs in :mod:`tablelens.plans.retail`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions import expressions as X
from tablelens.functions import labels as L
from tablelens.operators import classify as C
from tablelens.operators import frequency as Fq
from tablelens.operators import missing as M
from tablelens.operators import numeric as N
from tablelens.operators import profile as P
from tablelens.operators import temporal as Tm
from tablelens.operators.joined import missing_after_left_join
from tablelens.sources.tables import read_table


def events_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How event values are distributed and what share are outliers."""
    return N.numeric_summary(read_table(spark, data_dir, "events"), ["value"])


def lineitem_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen statistics for every numeric column of lineitem."""
    return N.numeric_summary(read_table(spark, data_dir, "lineitem"))


def lineitem_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full profile of lineitem across all three type families."""
    return P.profile(read_table(spark, data_dir, "lineitem"))


def lineitem_numeric_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode count, frequency, listed modes and modality of lineitem's numeric columns."""
    return N.numeric_modes(read_table(spark, data_dir, "lineitem"))


def events_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose value lies outside the Tukey fences of all event values."""
    rows = N.outliers(read_table(spark, data_dir, "events"), "value", ["event_id", "ts", "value"])
    return rows.select("event_id", "ts", "value", "side")


def orders_events_time_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes, span, distinct times and most frequent time of three time columns."""
    parts = []
    for table, column in (("orders", "o_orderdate"), ("lineitem", "l_shipdate"), ("events", "ts")):
        s = Tm.temporal_summary(read_table(spark, data_dir, table), [column])
        parts.append(
            s.select(
                F.lit(table).alias("table_name"),
                "column_name",
                "min_time",
                "max_time",
                "span_micros",
                "distinct_count",
                "top_value",
                "top_count",
                "top_pct",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def documents_labels_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of documents with their labels attached; labels cover some documents."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    counts = missing_after_left_join(docs, labels, "doc_id")
    ranked = counts.withColumn("null_pct", X.pct(F.col("null_count"), F.col("joined_rows")))
    # One row per joined column: the ranking window sees the width, not the rows.
    w = Window.orderBy(F.desc("null_pct"), F.asc("column_position"))
    return ranked.select("column_name", "null_count", "null_pct", F.row_number().over(w).cast("int").alias("rank"))


def documents_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent text, language and source of documents, values compared whole."""
    tops = Fq.top_values(read_table(spark, data_dir, "documents"), ["text", "lang", "source"])
    return tops.select("column_name", "top_value", "top_count", "top_pct", "distinct_count")


def part_variable_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable type of every part column; keyword substrings make names look ordinal."""
    return C.variable_types(read_table(spark, data_dir, "part"))


def embeddings_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distinct values and variable type of each embeddings column."""
    df = read_table(spark, data_dir, "embeddings")
    counts = P.column_counts(df)
    types = C.variable_types(df).select("column_name", "variable_type")
    return counts.join(types, "column_name").orderBy("column_position").select(
        "column_name", "null_count", "null_pct", "distinct_count", "variable_type"
    )


def customer_distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and kurtosis with labels for every numeric customer column."""
    return N.distribution_shape(read_table(spark, data_dir, "customer"))


def orders_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked frequency table of order status and priority."""
    return Fq.value_counts(read_table(spark, data_dir, "orders"), ["o_orderstatus", "o_orderpriority"], with_rank=True)


def missing_ranking(df: DataFrame) -> DataFrame:
    """Missing-value ranking of any table with the severity band of each column."""
    ranked = M.missing_values(df)
    return ranked.withColumn("severity", L.severity(F.col("null_pct"))).select(
        "column_name", "column_position", "null_count", "null_pct", "severity", "rank"
    )
