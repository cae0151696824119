"""The latest classified reading of each patient, kept current from the observation stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldbook.plans.vitals import OBSERVATION_COLUMNS, classify, type_observations
from fieldbook.session import stream_paths, use_utc
from fieldbook.sources.schemas import OBSERVATIONS
from fieldbook.streaming.sources import FILES_PER_TRIGGER, drain, read_raw_stream
from fieldbook.streaming.tables import append_changes, compact, current_rows

JOB = "vitals_latest_stream_v2"
COLUMNS = [*OBSERVATION_COLUMNS, "alert_level"]


def latest_per_patient(classified: DataFrame) -> DataFrame:
    """Per patient, the reading that sorts first by (known time first, latest time, smallest
    observation id), as a running ``min`` over an ordered struct.

    The aggregate lives in the streaming state store, so a late reading replaces the
    stored one only when it wins by that order, whatever the arrival order or batch
    boundaries; the state is partially aggregated on each task before the shuffle.
    """
    reading = F.struct(
        F.col("reading_ts").isNull().alias("no_time"),
        (-F.unix_micros("reading_ts")).alias("newest"),
        "observation_id", "systolic", "heart_rate", "device_status", "alert_level",
    )
    best = classified.groupBy("patient_id").agg(F.min(reading).alias("__best")).select("patient_id", "__best.*")
    return best.withColumn("reading_ts", F.timestamp_micros(-F.col("newest"))).select(*COLUMNS)


def start_latest(
    spark: SparkSession,
    base_dir: str,
    table_path: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Stream observations, classify them and upsert each patient's latest reading."""
    use_utc(spark)
    default_table, default_checkpoint = stream_paths(spark, JOB, base_dir)
    raw = read_raw_stream(spark, base_dir, "observations", max_files_per_trigger)
    latest = latest_per_patient(classify(type_observations(raw)))
    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint or default_checkpoint)
        .foreachBatch(append_changes(table_path or default_table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _schema(spark: SparkSession):
    return classify(type_observations(spark.createDataFrame([], OBSERVATIONS))).select(*COLUMNS).schema


def latest_table(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    return current_rows(spark, table_path or stream_paths(spark, JOB, base_dir)[0], ["patient_id"], _schema(spark))


def compact_latest(spark: SparkSession, base_dir: str, table_path: str | None = None) -> str | None:
    """Snapshot the latest-reading table so later reads skip the batches it covers."""
    return compact(spark, table_path or stream_paths(spark, JOB, base_dir)[0], ["patient_id"], _schema(spark))


def run_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Process every observation file present now and return the latest-reading table."""
    drain(start_latest(spark, base_dir))
    return latest_table(spark, base_dir)
