"""Ad campaigns: typed impressions, campaign metadata, engagement metrics, campaign
performance, top campaigns, daily totals and engagement-band mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions import band, guarded_ratio, utc_day
from fieldbook.operators import attach_dimension, top_n
from fieldbook.session import use_utc
from fieldbook.sources import RawTables, read_raw, write_table

DELIVERED = "DELIVERED"
CLICKED = "Y"
ENGAGEMENT_BANDS = ((80.0, "High"), (40.0, "Medium"))


def load_impressions(spark: SparkSession, tables: RawTables, fmt: str = "parquet", strict: bool = False) -> DataFrame:
    """Impressions read with their declared schema (UTC microsecond timestamps, doubles)."""
    use_utc(spark)
    return read_raw(spark, tables, "impressions", fmt, strict)


def load_campaigns(spark: SparkSession, tables: RawTables, fmt: str = "parquet", strict: bool = False) -> DataFrame:
    return read_raw(spark, tables, "campaigns", fmt, strict)


def engagement(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Impressions joined to campaigns, with ``watch_pct`` (0.0 for a missing or
    non-positive ad length, uncapped) and ``engagement_band`` (High, Medium, Low)."""
    joined = attach_dimension(impressions, campaigns, "campaign_id", ["campaign_name", "channel"])
    length = F.col("ad_length_seconds")
    pct = F.when(length.isNull() | (length <= 0), F.lit(0.0)).otherwise(
        guarded_ratio(F.col("watched_seconds"), length, 0.0) * 100
    )
    with_pct = joined.select(*impressions.columns, "campaign_name", "channel", pct.alias("watch_pct"))
    return with_pct.withColumn("engagement_band", band(F.col("watch_pct"), ENGAGEMENT_BANDS, "Low"))


def _delivered_totals(impressions: DataFrame, keys: list) -> DataFrame:
    return (
        impressions.filter(F.col("delivery_status") == DELIVERED)
        .groupBy(*keys)
        .agg(
            F.count("impression_id").alias("impression_count"),
            F.sum("spend_amount").alias("total_spend"),
            F.count_if(F.col("clicked") == CLICKED).alias("click_count"),
        )
    )


def campaign_performance(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Delivered impressions, spend and clicks per (campaign_id, campaign_name).

    Impressions are summed per campaign before meeting the campaign table, so the join
    handles one row per campaign and the hot campaign is condensed map-side.
    """
    per_campaign = _delivered_totals(impressions, ["campaign_id"])
    joined = attach_dimension(per_campaign, campaigns, "campaign_id", ["campaign_name"])
    return joined.groupBy("campaign_id", "campaign_name").agg(
        F.sum("impression_count").alias("impression_count"),
        F.sum("total_spend").alias("total_spend"),
        F.sum("click_count").alias("click_count"),
    )


def top_campaigns(performance: DataFrame, n: int = 3) -> DataFrame:
    """The n campaigns with the highest delivered spend."""
    order = [
        F.col("total_spend").desc_nulls_last(), F.col("campaign_id").asc(),
        F.col("campaign_name").asc_nulls_first(),
    ]
    return top_n(performance, n, order)


def daily_totals(impressions: DataFrame) -> DataFrame:
    """Delivered impressions, spend and clicks per (campaign_id, UTC day)."""
    with_day = impressions.withColumn("day", utc_day("impression_ts"))
    return _delivered_totals(with_day, ["campaign_id", "day"]).select(
        "campaign_id", "day",
        F.col("impression_count"), "total_spend", "click_count",
    )


def band_mix(engaged: DataFrame) -> DataFrame:
    """Delivered impressions per engagement band and mean watch percentage per campaign."""
    b = F.col("engagement_band")
    return (
        engaged.filter(F.col("delivery_status") == DELIVERED)
        .groupBy("campaign_id")
        .agg(
            F.count_if(b == "High").alias("high_count"),
            F.count_if(b == "Medium").alias("medium_count"),
            F.count_if(b == "Low").alias("low_count"),
            F.avg("watch_pct").alias("avg_watch_pct"),
        )
    )


def channel_summary(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Delivered impressions, spend, clicks and click-through rate per campaign channel.

    Summed per campaign first, so only one row per campaign meets the campaign table.
    """
    per_campaign = _delivered_totals(impressions, ["campaign_id"])
    joined = attach_dimension(per_campaign, campaigns, "campaign_id", ["channel"])
    totals = joined.groupBy("channel").agg(
        F.sum("impression_count").alias("impression_count"),
        F.sum("total_spend").alias("total_spend"),
        F.sum("click_count").alias("click_count"),
    )
    return totals.withColumn("click_rate", F.try_divide(F.col("click_count"), F.col("impression_count")))


# ---------------------------------------------------------------- jobs


def ad_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_impressions(spark, base_dir)


def impressions_with_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions inner-joined to the campaign table on campaign_id."""
    joined = attach_dimension(
        load_impressions(spark, base_dir), load_campaigns(spark, base_dir), "campaign_id",
        ["campaign_name", "channel"],
    )
    return joined


def campaign_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered-impression summary per campaign, not published."""
    return _performance(spark, base_dir)


def engagement_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement(load_impressions(spark, base_dir), load_campaigns(spark, base_dir))


def _performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_performance(load_impressions(spark, base_dir), load_campaigns(spark, base_dir))


def publish_campaign_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the delivered-impression summary per campaign as ``ad_campaign_performance``."""
    return write_table(_performance(spark, base_dir), "ad_campaign_performance")


def top_spend_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_campaigns(_performance(spark, base_dir), 3)


def publish_campaign_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish delivered totals per campaign and day as ``ad_campaign_daily``."""
    return write_table(daily_totals(load_impressions(spark, base_dir)), "ad_campaign_daily")


def engagement_band_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return band_mix(engagement_metrics(spark, base_dir))


def channel_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_summary(load_impressions(spark, base_dir), load_campaigns(spark, base_dir))


# ---------------------------------------------------------------- reference SQL

ENGAGEMENT_SQL = """
SELECT i.*, c.campaign_name, c.channel,
       CASE WHEN i.ad_length_seconds IS NULL OR i.ad_length_seconds <= 0 THEN 0.0
            ELSE i.watched_seconds / i.ad_length_seconds * 100 END AS watch_pct,
       CASE WHEN (CASE WHEN i.ad_length_seconds IS NULL OR i.ad_length_seconds <= 0 THEN 0.0
                       ELSE i.watched_seconds / i.ad_length_seconds * 100 END) >= 80 THEN 'High'
            WHEN (CASE WHEN i.ad_length_seconds IS NULL OR i.ad_length_seconds <= 0 THEN 0.0
                       ELSE i.watched_seconds / i.ad_length_seconds * 100 END) >= 40 THEN 'Medium'
            ELSE 'Low' END AS engagement_band
FROM impressions i JOIN campaigns c ON i.campaign_id = c.campaign_id
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH e AS ({ENGAGEMENT_SQL})
SELECT campaign_id, campaign_name, COUNT(impression_id) AS impression_count,
       SUM(spend_amount) AS total_spend, COUNT(*) FILTER (WHERE clicked = 'Y') AS click_count
FROM e WHERE delivery_status = 'DELIVERED' GROUP BY 1, 2
"""

TOP_CAMPAIGNS_SQL = f"""
SELECT * FROM ({CAMPAIGN_PERFORMANCE_SQL})
ORDER BY total_spend DESC NULLS LAST, campaign_id ASC, campaign_name ASC NULLS FIRST LIMIT 3
"""

CAMPAIGN_DAILY_SQL = """
SELECT campaign_id, CAST(impression_ts AS DATE) AS day, COUNT(impression_id) AS impression_count,
       SUM(spend_amount) AS total_spend, COUNT(*) FILTER (WHERE clicked = 'Y') AS click_count
FROM impressions WHERE delivery_status = 'DELIVERED' GROUP BY 1, 2
"""

BAND_MIX_SQL = f"""
WITH e AS ({ENGAGEMENT_SQL})
SELECT campaign_id,
       COUNT(*) FILTER (WHERE engagement_band = 'High') AS high_count,
       COUNT(*) FILTER (WHERE engagement_band = 'Medium') AS medium_count,
       COUNT(*) FILTER (WHERE engagement_band = 'Low') AS low_count,
       AVG(watch_pct) AS avg_watch_pct
FROM e WHERE delivery_status = 'DELIVERED' GROUP BY 1
"""

HOURLY_WINDOWS_SQL = """
SELECT campaign_id, CAST(date_trunc('hour', impression_ts) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', impression_ts) + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       COUNT(*) AS impression_count, SUM(spend_amount) AS total_spend
FROM impressions WHERE delivery_status = 'DELIVERED' GROUP BY 1, 2, 3
"""

CHANNEL_SUMMARY_SQL = """
WITH d AS (SELECT i.*, c.channel FROM impressions i JOIN campaigns c ON i.campaign_id = c.campaign_id
           WHERE i.delivery_status = 'DELIVERED')
SELECT channel, COUNT(impression_id) AS impression_count, SUM(spend_amount) AS total_spend,
       COUNT(*) FILTER (WHERE clicked = 'Y') AS click_count,
       COUNT(*) FILTER (WHERE clicked = 'Y') / NULLIF(COUNT(impression_id), 0) AS click_rate
FROM d GROUP BY 1
"""

CAMPAIGN_JOIN_SQL = """
SELECT i.campaign_id, i.impression_id, i.impression_ts, i.watched_seconds, i.ad_length_seconds,
       i.spend_amount, i.clicked, i.delivery_status, c.campaign_name, c.channel
FROM impressions i JOIN campaigns c ON i.campaign_id = c.campaign_id
"""
