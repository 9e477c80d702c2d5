"""Reliable materialisation of intermediate tables that several plan branches reuse.

A frequency table feeds quartiles (three selection rounds), outlier counts, modes and
distinct counts. Left lazy, each consumer would rescan the input. :func:`reuse` writes
it once with ``DataFrame.checkpoint``, into the shared folder the cluster names in
``spark.checkpoint.dir``, which also cuts the lineage: a lost executor costs a re-read
of checkpoint files, never a rescan of the source.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when none is configured."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if value and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; raises when the session names none."""
    value = checkpoint_dir(spark)
    if not value:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach (for example on HDFS or S3)"
        )
    return value.rstrip("/")


def reuse(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once for several consumers.

    Uses a reliable checkpoint when the session has a checkpoint folder. Writing a
    checkpoint runs the plan a second time after the first job, so the rows are cached
    for the length of the write and released once the files exist. Without a
    checkpoint folder it falls back to a disk-backed cache, whose lost blocks Spark
    recomputes from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return cached.checkpoint(eager=True)
        finally:
            cached.unpersist()
    return df.persist(StorageLevel.MEMORY_AND_DISK)
