"""File-stream sources and the run loop shared by every streaming job.

A table folder (or a single Parquet file) is read as a stream of files with the schema
stored in the table's files. Progress and operator state live in a checkpoint folder
under the session's shared ``spark.checkpoint.dir``; a restart resumes from it, so a
file is processed exactly once. Sinks are ``foreachBatch`` functions that either
overwrite a small current-result table or overwrite one ``batch_id`` partition, which
makes a replayed batch rewrite its own output instead of adding to it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bumped whenever the layout of stored state changes, so old checkpoints are not reused.
STATE_VERSION = "2"


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table folder, or one Parquet file, as a stream of files."""
    schema = spark.read.parquet(path).schema
    files = spark.read.parquet(path).inputFiles()
    clean = path.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(clean) and not files[0].rstrip("/").endswith(clean + "/")
    if single_file:
        folder, name = posixpath.split(clean)
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(clean)


def run_available(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process every file available now through ``sink`` and stop; resumable from ``checkpoint``."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_once(sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A sink that reads its batch several times, while the state behind it is evaluated once."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    return keep


def overwrite_table(path: str) -> Callable[[DataFrame, int], None]:
    """A sink that replaces a small current-result table with each batch's output."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return sink


def write_batch_partition(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write a batch's rows as partition ``batch_id`` of ``path``, replacing any earlier attempt."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
