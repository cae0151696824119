"""Food-delivery delays: delay hours per order, orders delayed past a threshold, the
partner with the most delay hours and the reason with the highest mean delay.

Orders come from the trips table, where each trip is also a food-delivery order: the
promised time is the expected delivery and the actual time the delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions import elapsed_seconds, negative_to_zero, parse_timestamp
from fieldbook.operators import best_row
from fieldbook.session import use_utc
from fieldbook.sources import RawTables, read_raw, write_table

DELAY_THRESHOLD_HOURS = 2.0
ORDER_COLUMNS = ["order_id", "partner", "expected_delivery", "actual_delivery", "delay_reason"]


def orders_from_trips(trips_raw: DataFrame) -> DataFrame:
    """Delivery orders as text columns, one per trip."""
    return trips_raw.select(
        F.col("trip_id").alias("order_id"),
        "partner",
        F.col("promised_ts").alias("expected_delivery"),
        F.col("actual_ts").alias("actual_delivery"),
        "delay_reason",
    )


def load_orders(spark: SparkSession, tables: RawTables, fmt: str = "parquet") -> DataFrame:
    use_utc(spark)
    return orders_from_trips(read_raw(spark, tables, "trips", fmt))


def _hours_between(later: str, earlier: str) -> Column:
    return elapsed_seconds(parse_timestamp(later), parse_timestamp(earlier)) / 3600.0


def compute_delay(orders: DataFrame) -> DataFrame:
    """Add ``delay_hours`` = actual - expected in hours; negative becomes 0.0, NULL or
    unparsable text stays NULL."""
    return orders.withColumn("delay_hours", negative_to_zero(_hours_between("actual_delivery", "expected_delivery")))


def delayed_orders(with_delay: DataFrame, threshold: float = DELAY_THRESHOLD_HOURS) -> DataFrame:
    """Orders delayed by more than ``threshold`` hours, with ``delay`` = hours early
    (expected - actual, clamped at 0.0), which is 0.0 on every kept row."""
    early = negative_to_zero(_hours_between("expected_delivery", "actual_delivery"))
    return with_delay.withColumn("delay", early).filter(F.col("delay_hours") > threshold)


def worst_partner(with_delay: DataFrame) -> DataFrame:
    """The partner with the largest total delay hours (NULL totals last); no row if empty."""
    totals = with_delay.groupBy("partner").agg(F.sum("delay_hours").alias("total_delay"))
    return best_row(totals, [F.col("total_delay").desc_nulls_last(), F.col("partner").asc_nulls_first()])


def worst_reason(with_delay: DataFrame) -> DataFrame:
    """The delay reason with the highest mean delay, NULL reason included; no row if empty."""
    means = with_delay.groupBy("delay_reason").agg(F.avg("delay_hours").alias("avg_delay"))
    return best_row(means, [F.col("avg_delay").desc_nulls_last(), F.col("delay_reason").asc_nulls_first()])


# ---------------------------------------------------------------- jobs


def orders_with_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with its delay hours."""
    return compute_delay(load_orders(spark, base_dir))


def orders_delayed_past_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders delayed past the threshold, not published."""
    return delayed_orders(compute_delay(load_orders(spark, base_dir)))


def publish_delayed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish orders delayed past the threshold as ``delivery_delayed_orders``."""
    rows = delayed_orders(compute_delay(load_orders(spark, base_dir)))
    return write_table(rows, "delivery_delayed_orders")


def most_delayed_partner(spark: SparkSession, base_dir: str) -> DataFrame:
    return worst_partner(compute_delay(load_orders(spark, base_dir)))


def highest_mean_delay_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    return worst_reason(compute_delay(load_orders(spark, base_dir)))


# ---------------------------------------------------------------- reference SQL

ORDER_DELAY_SQL = """
WITH o AS (SELECT trip_id AS order_id, partner, promised_ts AS expected_delivery,
                  actual_ts AS actual_delivery, delay_reason FROM trips),
p AS (SELECT *, (epoch(try_strptime(actual_delivery, '%Y-%m-%d %H:%M:%S'))
                 - epoch(try_strptime(expected_delivery, '%Y-%m-%d %H:%M:%S'))) / 3600.0 AS h FROM o)
SELECT * EXCLUDE (h), CASE WHEN h < 0 THEN 0.0 ELSE h END AS delay_hours,
       CASE WHEN -h < 0 THEN 0.0 ELSE -h END AS delay
FROM p
"""

DELAYED_ORDERS_SQL = f"SELECT * FROM ({ORDER_DELAY_SQL}) WHERE delay_hours > 2.0"

WORST_PARTNER_SQL = f"""
SELECT partner, SUM(delay_hours) AS total_delay FROM ({ORDER_DELAY_SQL}) GROUP BY 1
ORDER BY total_delay DESC NULLS LAST, partner ASC NULLS FIRST LIMIT 1
"""

WORST_REASON_SQL = f"""
SELECT delay_reason, AVG(delay_hours) AS avg_delay FROM ({ORDER_DELAY_SQL}) GROUP BY 1
ORDER BY avg_delay DESC NULLS LAST, delay_reason ASC NULLS FIRST LIMIT 1
"""

ORDER_WITH_DELAY_SQL = f"SELECT * EXCLUDE (delay) FROM ({ORDER_DELAY_SQL})"
