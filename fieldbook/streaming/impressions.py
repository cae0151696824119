"""Live campaign summary and hourly event-time windows from the impression stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldbook.plans.ads import CLICKED, DELIVERED, load_campaigns
from fieldbook.session import stream_paths, use_utc
from fieldbook.streaming.sources import FILES_PER_TRIGGER, drain, read_raw_stream
from fieldbook.streaming.tables import add_batches, all_batches, append_changes, compact, current_rows, summarize_batches

SUMMARY_JOB = "impression_summary_stream_v1"
WINDOW_JOB = "impression_hourly_windows_v2"
LATENESS = "4 days"
WINDOW = "1 hour"

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("impression_count", T.LongType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("click_count", T.LongType()),
    ]
)
PART_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("impression_count", T.LongType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("newest", T.TimestampType()),
    ]
)


def _writer(df: DataFrame, checkpoint: str, available_now: bool, interval: str):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)


# ---------------------------------------------------------------- campaign summary


def summarize(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Delivered impressions, spend and clicks per (campaign_id, campaign_name).

    The campaign table is a static, fixed-size dimension joined to every micro-batch; late
    rows simply add to their campaign's running totals.
    """
    joined = impressions.join(campaigns.select("campaign_id", "campaign_name"), on="campaign_id")
    return (
        joined.filter(F.col("delivery_status") == DELIVERED)
        .groupBy("campaign_id", "campaign_name")
        .agg(
            F.count("impression_id").alias("impression_count"),
            F.sum("spend_amount").alias("total_spend"),
            F.count_if(F.col("clicked") == CLICKED).alias("click_count"),
        )
    )


def start_summary(
    spark: SparkSession, base_dir: str, table_path: str | None = None, checkpoint: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    interval: str = "1 minute",
) -> StreamingQuery:
    use_utc(spark)
    default_table, default_checkpoint = stream_paths(spark, SUMMARY_JOB, base_dir)
    stream = read_raw_stream(spark, base_dir, "impressions", max_files_per_trigger)
    summary = summarize(stream, load_campaigns(spark, base_dir))
    writer = _writer(summary, checkpoint or default_checkpoint, available_now, interval).outputMode("update")
    return writer.foreachBatch(append_changes(table_path or default_table)).start()


def summary_table(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    path = table_path or stream_paths(spark, SUMMARY_JOB, base_dir)[0]
    return current_rows(spark, path, ["campaign_id", "campaign_name"], SUMMARY_SCHEMA)


def compact_summary(spark: SparkSession, base_dir: str, table_path: str | None = None) -> str | None:
    """Snapshot the campaign summary table so later reads skip the batches it covers."""
    path = table_path or stream_paths(spark, SUMMARY_JOB, base_dir)[0]
    return compact(spark, path, ["campaign_id", "campaign_name"], SUMMARY_SCHEMA)


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Process every impression file present now and return the campaign summary table."""
    drain(start_summary(spark, base_dir))
    return summary_table(spark, base_dir)


# ---------------------------------------------------------------- hourly windows


def _window_parts(impressions: DataFrame) -> DataFrame:
    """What some impressions add to each campaign's hourly windows, and the newest time seen."""
    hour = F.window("impression_ts", WINDOW)
    delivered = F.col("delivery_status") == DELIVERED
    return impressions.groupBy("campaign_id", hour.alias("w")).agg(
        F.count_if(delivered).alias("impression_count"),
        F.sum(F.when(delivered, F.col("spend_amount"))).alias("total_spend"),
        F.max("impression_ts").alias("newest"),
    ).select("campaign_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "impression_count", "total_spend", "newest")


def _add_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy("campaign_id", "window_start", "window_end").agg(
        F.sum("impression_count").alias("impression_count"), F.sum("total_spend").alias("total_spend"), F.max("newest").alias("newest")
    )


def hourly_windows(impressions: DataFrame) -> DataFrame:
    """Delivered impressions and spend per campaign and one-hour event-time window."""
    return _window_parts(impressions).filter(F.col("impression_count") > 0).drop("newest")


def start_windows(
    spark: SparkSession, base_dir: str, table_path: str | None = None, checkpoint: str | None = None,
    available_now: bool = True, max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Store what each micro-batch adds to the hourly windows.

    The sums are added up on reading, so a row counts in its window however late it arrives, and
    the result depends neither on the order of the files nor on how they fall into batches. The
    stream itself keeps no state.
    """
    use_utc(spark)
    default_table, default_checkpoint = stream_paths(spark, WINDOW_JOB, base_dir)
    add = add_batches(table_path or default_table)
    stream = read_raw_stream(spark, base_dir, "impressions", max_files_per_trigger)
    writer = _writer(stream, checkpoint or default_checkpoint, available_now, interval)
    return writer.foreachBatch(lambda batch, batch_id: add(_window_parts(batch), batch_id)).start()


def _stored_windows(spark: SparkSession, base_dir: str, table_path: str | None) -> DataFrame:
    path = table_path or stream_paths(spark, WINDOW_JOB, base_dir)[0]
    return _add_up(all_batches(spark, path, PART_SCHEMA))


def final_windows(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Every window over all impressions read so far; right once the input has ended."""
    return _stored_windows(spark, base_dir, table_path).filter(F.col("impression_count") > 0).drop("newest")


def closed_windows(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """The published windows of a running stream: those that ended more than the lateness
    allowance before the newest impression. Rows that arrive later still correct them."""
    newest = _stored_windows(spark, base_dir, table_path).agg(F.max("newest")).first()[0]
    passed = F.col("window_end") < F.lit(newest) - F.expr(f"INTERVAL {LATENESS}")
    return final_windows(spark, base_dir, table_path).filter(passed)


def compact_windows(spark: SparkSession, base_dir: str, table_path: str | None = None) -> None:
    """Add up the batches stored so far, so that later reads skip them."""
    summarize_batches(spark, table_path or stream_paths(spark, WINDOW_JOB, base_dir)[0], _add_up, PART_SCHEMA)


def run_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Process every impression file present now and return the drained window table."""
    drain(start_windows(spark, base_dir))
    return final_windows(spark, base_dir)
