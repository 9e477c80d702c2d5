"""Profile history of a table that arrives in monthly deliveries.

Each delivery is read once. Its partial results (counters and frequency tables) are stored under
``partials/<table>/delivery_month=...``, and the profile of everything up to it under
``profile/delivery_month=...``. A refresh reads the rows that came after the last stored profile,
stores their partial results and puts them together with the earlier ones.

A month counts as delivered once its profile is stored, which is the last step. A refresh that
was stopped before is repeated whole and replaces what it had written, so no delivery counts twice.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions import expressions as X
from tablelens.functions import types as ty
from tablelens.operators.grouped_profile import FIELDS, GROUP, Partial, partial_results, profile_of
from tablelens.operators.running_profile import running_profile
from tablelens.sources.tables import has_table_at, job_folder, read_table, table_path

MONTH = "delivery_month"


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every purchases column after each monthly delivery, all earlier ones included."""
    folder = job_folder(spark, "profile_history", table_path(data_dir, "purchases"))
    return refresh_history(read_table(spark, data_dir, "purchases"), "recorded_at", folder)


def refresh_history(df: DataFrame, recorded: str, folder: str) -> DataFrame:
    """Bring the profile history in ``folder`` up to date with ``df`` and return it.

    ``recorded`` is the time column whose UTC month is a row's delivery; rows without it are left
    out. Only months after the last stored one are read, so a month must be complete when it is
    first refreshed. Returns ``(delivery_month, ...)`` with the fields of
    :func:`tablelens.operators.grouped_profile.profile_by_group`.
    """
    spark = df.sparkSession
    profiles = f"{folder}/profile"
    last = None
    if has_table_at(spark, profiles):
        last = spark.read.schema(f"{MONTH} string").parquet(profiles).agg(F.max(MONTH)).first()[0]
    (column,) = ty.columns_of(df, [recorded])
    new = df.where(X.col(recorded).isNotNull())
    if last:
        # Compared with the stored column itself, so that the reader skips files of earlier months.
        new = new.where(X.col(recorded) >= _first_moment_after(last, column))
    month = F.date_format(X.utc_wall_clock(recorded, column.dtype), "yyyy-MM")
    added = partial_results(new.withColumn(MONTH, month), MONTH)
    for name, table in added._asdict().items():
        rows = table.withColumnRenamed(GROUP, MONTH)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(f"{folder}/partials/{name}")

    schemas = {name: table.withColumnRenamed(GROUP, MONTH).schema for name, table in added._asdict().items()}
    stored = {name: spark.read.schema(schema).parquet(f"{folder}/partials/{name}") for name, schema in schemas.items()}
    months = stored["facts"].select(F.col(MONTH).alias(GROUP)).distinct()
    months = months.where(F.col(GROUP) > last) if last else months
    if not months.isEmpty():
        parts = Partial(**{name: table.withColumnRenamed(MONTH, GROUP) for name, table in stored.items()})
        rows = running_profile(parts, months).withColumnRenamed(GROUP, MONTH)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(profiles)
    elif not last:
        return profile_of(added).select(F.col(GROUP).alias(MONTH), *FIELDS)
    return spark.read.option("basePath", profiles).schema(f"{MONTH} string, {_PROFILE}").parquet(profiles).select(MONTH, *FIELDS)


_PROFILE = """column_name string, variable_type string, row_count bigint, non_null_count bigint, null_count bigint,
    null_pct double, distinct_count bigint, min_value double, q1 double, median double, mean double, q3 double,
    max_value double, mode_count bigint, modality string, value_range double, iqr double, variance double,
    stddev double, lower_fence double, upper_fence double, outlier_pct double, skewness double, skew_class string,
    kurtosis double, kurtosis_class string, top_value string, top_count bigint, top_pct double,
    min_time timestamp_ntz, max_time timestamp_ntz, span_micros bigint"""


def _first_moment_after(month: str, column: ty.ColumnInfo) -> object:
    """The start of the month after ``yyyy-MM`` in UTC, in the type of ``column``."""
    year, number = map(int, month.split("-"))
    start = datetime.datetime(year + number // 12, number % 12 + 1, 1, tzinfo=datetime.timezone.utc)
    if column.storage_type == "timestamp":
        return F.timestamp_seconds(F.lit(int(start.timestamp())))
    return F.lit(f"{start:%Y-%m-%d}").cast(column.dtype)
