"""Reading tables and writing results.

A table is a Parquet file or a folder of Parquet files named ``<name>.parquet`` inside
a data folder; several files of one table are read together, with the schema stored in
their footers. Results are written as Parquet and read back, so callers get a frame
backed by the written files rather than by the lineage that produced them.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablelens.functions import types as ty
from tablelens.sources.checkpoint import require_checkpoint_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with the schema stored in its files.

    Rejects a table without columns or with two columns of the same name.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    ty.columns_of(df)
    return df


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether ``data_dir`` holds table ``name``."""
    return has_table_at(spark, table_path(data_dir, name))


def has_table_at(spark: SparkSession, path: str) -> bool:
    """Whether there is a Parquet table at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


NAMESPACE_CONF = "spark.tablelens.namespace"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for a job's outputs and state under the shared checkpoint folder.

    The same job over the same inputs always gets the same folder, so a rerun resumes
    or replaces its own earlier output instead of starting a second copy. The session
    setting ``spark.tablelens.namespace`` (default ``default``) keeps separate sets of
    state apart, for example a trial run beside the production one.
    """
    namespace = spark.conf.get(NAMESPACE_CONF, "default")
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:16]
    return f"{require_checkpoint_dir(spark)}/tablelens/{namespace}/{job}/{digest}"


class ProfileStore:
    """A stored profile table keyed by ``(table_name, column_name)``.

    Rows are stored partitioned by ``table_name``. Refreshing a table replaces its
    whole partition with dynamic partition overwrite, so its earlier rows (including
    columns it no longer has) disappear, other tables' rows stay as they were, and a
    rerun after a stop rewrites the same partition instead of adding duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def upsert(self, rows: DataFrame) -> None:
        if "table_name" not in rows.columns:
            raise ValueError("profile rows need a table_name column")
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("table_name")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)
