"""Streaming reads of the raw tables and the drain-and-stop trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldbook.sources import RAW_SCHEMAS, raw_path
from fieldbook.sources.files import is_directory

# Files taken per micro-batch: a backlog is worked off in bounded, checkpointed steps
# rather than in one huge batch.
FILES_PER_TRIGGER = 64


def read_raw_stream(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream raw table ``name`` from ``base_dir`` with its declared schema, oldest file first.

    A table stored as a folder of files streams that folder; a table stored as one file
    streams its parent folder restricted to that file name.
    """
    path = raw_path(base_dir, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).load(base_dir)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process all input present at its start."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
