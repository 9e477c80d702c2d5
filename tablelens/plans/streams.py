"""Streaming jobs: running profiles of the purchases and survey feeds as files arrive.

Each job reads the table's folder as a file stream, processes every file available
now and returns the current result. Its checkpoint and result tables sit in a folder
of their own under the session's ``spark.checkpoint.dir``, keyed by the job and the
source, so a rerun resumes where the last run stopped and only new files are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.streaming import running as R
from tablelens.streaming.source import STATE_VERSION
from tablelens.sources.tables import job_folder, table_path


def _state(spark: SparkSession, job: str, source: str) -> str:
    return job_folder(spark, job, STATE_VERSION, source)


def stream_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts of every purchases column, current over all files received."""
    src = table_path(data_dir, "purchases")
    return R.running_missing_values(spark, src, _state(spark, "stream_missing_values", src))


def stream_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and exact distinct counts of purchases' scalar columns over the stream."""
    src = table_path(data_dir, "purchases")
    return R.running_column_counts(spark, src, _state(spark, "stream_column_counts", src))


def stream_numeric_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running moments and corrected shape of purchase price and quantity."""
    src = table_path(data_dir, "purchases")
    return R.running_numeric_moments(spark, src, _state(spark, "stream_numeric_moments", src), ["price", "quantity"])


def stream_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running frequency table of category, satisfaction and payment."""
    src = table_path(data_dir, "purchases")
    cols = ["category", "satisfaction", "payment"]
    return R.running_value_counts(spark, src, _state(spark, "stream_value_counts", src), cols)


def stream_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running most frequent value of every purchases string column."""
    src = table_path(data_dir, "purchases")
    return R.running_top_values(spark, src, _state(spark, "stream_top_values", src))


def stream_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running extremes and span of purchased_at and recorded_at, late rows included."""
    src = table_path(data_dir, "purchases")
    return R.running_time_span(spark, src, _state(spark, "stream_time_span", src), ["purchased_at", "recorded_at"])


def stream_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fourteen-statistic summary of purchase price over the stream."""
    src = table_path(data_dir, "purchases")
    s = R.running_numeric_summary(spark, src, _state(spark, "stream_numeric_summary", src), ["price"])
    return s.drop("outlier_count")


def stream_outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier share of purchase price against the fences of everything received."""
    src = table_path(data_dir, "purchases")
    return R.running_outlier_share(spark, src, _state(spark, "stream_outlier_share", src), ["price"])


def stream_survey_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable type, missing share and severity of every survey column, stored after each batch."""
    src = table_path(data_dir, "survey_responses")
    return R.running_diagnosis(spark, src, _state(spark, "stream_survey_diagnosis", src)).select(
        "column_name", "variable_type", "null_pct", "severity"
    )


def stream_daily_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing price, satisfaction and customer per day of sale, late rows updating their day."""
    src = table_path(data_dir, "purchases")
    cols = ["price", "satisfaction", "customer_id"]
    return R.running_daily_null_counts(spark, src, _state(spark, "stream_daily_null_counts", src), "purchased_at", cols)
