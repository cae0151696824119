"""Continuous settlement ingest into a typed, append-only settlements table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldbook.plans.settlements import type_settlements
from fieldbook.session import stream_paths, use_utc
from fieldbook.sources.schemas import SETTLEMENTS
from fieldbook.streaming.sources import FILES_PER_TRIGGER, drain, read_raw_stream
from fieldbook.streaming.tables import read_sink

JOB = "settlements_ingested_v1"


def start_ingest(
    spark: SparkSession,
    base_dir: str,
    table_path: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Stream settlement files into a typed Parquet table.

    The file sink commits each micro-batch's files in its metadata log together with the
    checkpointed source offsets, so after a stop and restart every input row lands in the
    table exactly once; repeated input rows stay repeated.
    """
    use_utc(spark)
    default_table, default_checkpoint = stream_paths(spark, JOB, base_dir)
    typed = type_settlements(read_raw_stream(spark, base_dir, "settlements", max_files_per_trigger))
    writer = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint or default_checkpoint)
        .option("path", table_path or default_table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def ingested_table(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    schema = type_settlements(spark.createDataFrame([], SETTLEMENTS)).schema
    return read_sink(spark, table_path or stream_paths(spark, JOB, base_dir)[0], schema)


def run_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every settlement file present now and return the settlements table."""
    drain(start_ingest(spark, base_dir))
    return ingested_table(spark, base_dir)
