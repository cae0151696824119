"""Last-mile delivery trips: typed trips, delay and speed metrics, partner summaries,
significant delays, the worst delay reason, monthly partner delay and delay quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions import elapsed_seconds, first_day_of_month, parse_timestamp, positive_or_zero
from fieldbook.operators import best_row, rank_by_value, single_row
from fieldbook.session import use_utc
from fieldbook.sources import RawTables, read_raw, write_table

COMPLETED = "Completed"
DELAY_THRESHOLD_HOURS = 1.0
MIN_DISTANCE_KM = 20.0


def type_trips(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the three trip times from 'yyyy-MM-dd HH:mm:ss'; other text gives NULL."""
    return raw.withColumns({c: parse_timestamp(c, strict=strict) for c in ("dispatch_ts", "promised_ts", "actual_ts")})


def load_trips(spark: SparkSession, tables: RawTables, fmt: str = "parquet", strict: bool = False) -> DataFrame:
    use_utc(spark)
    return type_trips(read_raw(spark, tables, "trips", fmt, strict), strict)


def trip_metrics(trips: DataFrame) -> DataFrame:
    """Add ``delay_hours`` and ``trip_hours`` (positive hours, else 0.0, NULL included) and
    ``avg_speed_kmph`` (distance / trip hours when those are positive, else 0.0)."""
    delay = positive_or_zero(elapsed_seconds("actual_ts", "promised_ts") / 3600.0)
    hours = positive_or_zero(elapsed_seconds("actual_ts", "dispatch_ts") / 3600.0)
    with_hours = trips.withColumns({"delay_hours": delay, "trip_hours": hours})
    speed = F.when(F.col("trip_hours") > 0, F.col("distance_km") / F.col("trip_hours")).otherwise(F.lit(0.0))
    return with_hours.withColumn("avg_speed_kmph", speed)


def completed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status") == COMPLETED)


def partner_summary(metrics: DataFrame) -> DataFrame:
    """Completed trips per partner: total delay hours, mean fare, trip count."""
    return completed(metrics).groupBy("partner").agg(
        F.sum("delay_hours").alias("total_delay_hours"),
        F.avg("fare_amount").alias("avg_fare"),
        F.count("trip_id").alias("trip_count"),
    )


def significant_delays(
    metrics: DataFrame, delay_threshold: float = DELAY_THRESHOLD_HOURS, min_distance: float = MIN_DISTANCE_KM
) -> DataFrame:
    """Trips delayed by more than ``delay_threshold`` hours over at least ``min_distance``."""
    return metrics.filter((F.col("delay_hours") > delay_threshold) & (F.col("distance_km") >= min_distance))


def worst_delay_reason(metrics: DataFrame) -> DataFrame:
    """The delay reason with the highest mean delay; ('', 0.0) if no trip has a reason."""
    means = (
        metrics.filter(F.col("delay_reason").isNotNull())
        .groupBy("delay_reason")
        .agg(F.avg("delay_hours").alias("avg_delay_hours"))
    )
    best = best_row(means, [F.col("avg_delay_hours").desc_nulls_last(), F.col("delay_reason").asc()])
    return single_row(best, {"delay_reason": "", "avg_delay_hours": 0.0})


def partner_monthly_delay(metrics: DataFrame) -> DataFrame:
    """Completed trips, late trips and delay hours per (partner, dispatch month)."""
    return (
        completed(metrics)
        .withColumn("month", first_day_of_month("dispatch_ts"))
        .groupBy("partner", "month")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count_if(F.col("delay_hours") > 0).alias("late_trip_count"),
            F.sum("delay_hours").alias("total_delay_hours"),
        )
    )


def delay_quantiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of delay hours per partner over completed trips."""
    q = F.percentile_approx("delay_hours", [0.5, 0.9], accuracy)
    return (
        completed(metrics)
        .groupBy("partner")
        .agg(F.count(F.lit(1)).alias("trip_count"), q.alias("__q"))
        .select(
            "partner", "trip_count",
            F.col("__q")[0].alias("p50_delay_hours"), F.col("__q")[1].alias("p90_delay_hours"),
        )
    )


def on_time_rank(metrics: DataFrame) -> DataFrame:
    """Per partner over completed trips: trips, on-time trips and the on-time share, ranked by
    share descending (ties share a rank, gaps after). A trip is on time if its promised and
    actual times are known and it has no delay."""
    known = F.col("actual_ts").isNotNull() & F.col("promised_ts").isNotNull()
    per_partner = (
        completed(metrics)
        .groupBy("partner")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.count_if(known & (F.col("delay_hours") == 0)).alias("on_time_count"),
        )
        .withColumn("on_time_share", F.col("on_time_count") / F.col("trip_count"))
    )
    return rank_by_value(per_partner, "on_time_share", "on_time_rank", materialize=True)


# ---------------------------------------------------------------- jobs


def trip_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_trips(spark, base_dir)


def metrics_per_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_metrics(load_trips(spark, base_dir))


def publish_partner_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest trips end to end and publish the partner summary as ``trip_partner_summary``."""
    return write_table(partner_summary(metrics_per_trip(spark, base_dir)), "trip_partner_summary")


def partner_delay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The completed-trip summary per partner, not published."""
    return partner_summary(metrics_per_trip(spark, base_dir))


def delayed_long_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return significant_delays(metrics_per_trip(spark, base_dir))


def worst_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    return worst_delay_reason(metrics_per_trip(spark, base_dir))


def monthly_partner_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return partner_monthly_delay(metrics_per_trip(spark, base_dir))


def partner_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return delay_quantiles(metrics_per_trip(spark, base_dir))


def partner_on_time_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return on_time_rank(metrics_per_trip(spark, base_dir))


# ---------------------------------------------------------------- reference SQL

TYPED_TRIPS_SQL = """
SELECT trip_id, partner,
       CAST(try_strptime(dispatch_ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS dispatch_ts,
       CAST(try_strptime(promised_ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS promised_ts,
       CAST(try_strptime(actual_ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS actual_ts,
       distance_km, fare_amount, status, delay_reason
FROM trips
"""

TRIP_METRICS_SQL = f"""
WITH t AS ({TYPED_TRIPS_SQL}),
h AS (SELECT *, (epoch(actual_ts) - epoch(promised_ts)) / 3600.0 AS d,
                (epoch(actual_ts) - epoch(dispatch_ts)) / 3600.0 AS th FROM t),
m AS (SELECT * EXCLUDE (d, th),
             CASE WHEN d > 0 THEN d ELSE 0.0 END AS delay_hours,
             CASE WHEN th > 0 THEN th ELSE 0.0 END AS trip_hours FROM h)
SELECT *, CASE WHEN trip_hours > 0 THEN distance_km / trip_hours ELSE 0.0 END AS avg_speed_kmph
FROM m
"""

PARTNER_SUMMARY_SQL = f"""
SELECT partner, SUM(delay_hours) AS total_delay_hours, AVG(fare_amount) AS avg_fare,
       COUNT(trip_id) AS trip_count
FROM ({TRIP_METRICS_SQL}) WHERE status = 'Completed' GROUP BY 1
"""

SIGNIFICANT_DELAYS_SQL = f"""
SELECT * FROM ({TRIP_METRICS_SQL}) WHERE delay_hours > 1.0 AND distance_km >= 20.0
"""

WORST_REASON_SQL = f"""
WITH g AS (SELECT delay_reason, AVG(delay_hours) AS avg_delay_hours
           FROM ({TRIP_METRICS_SQL}) WHERE delay_reason IS NOT NULL GROUP BY 1),
b AS (SELECT * FROM g ORDER BY avg_delay_hours DESC NULLS LAST, delay_reason ASC LIMIT 1)
SELECT delay_reason, avg_delay_hours FROM b
UNION ALL SELECT '', 0.0 WHERE NOT EXISTS (SELECT 1 FROM b)
"""

PARTNER_MONTHLY_SQL = f"""
SELECT partner, CAST(date_trunc('month', dispatch_ts) AS DATE) AS month, COUNT(*) AS trip_count,
       COUNT(*) FILTER (WHERE delay_hours > 0) AS late_trip_count,
       SUM(delay_hours) AS total_delay_hours
FROM ({TRIP_METRICS_SQL}) WHERE status = 'Completed' GROUP BY 1, 2
"""

ON_TIME_RANK_SQL = f"""
WITH p AS (SELECT partner, COUNT(*) AS trip_count, COUNT(*) FILTER (
               WHERE delay_hours = 0 AND actual_ts IS NOT NULL AND promised_ts IS NOT NULL) AS on_time_count
           FROM ({TRIP_METRICS_SQL}) WHERE status = 'Completed' GROUP BY 1)
SELECT *, on_time_count / trip_count AS on_time_share,
       CAST(RANK() OVER (ORDER BY on_time_count / trip_count DESC NULLS LAST) AS INT) AS on_time_rank
FROM p
"""
