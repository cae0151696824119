"""Merchant settlements: typed load, enrichment with merchant profiles, unsettled
merchants, merchant ranking, monthly net, daily status counts, review-queue exposure and
the current row per settlement id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.functions import (
    TIMESTAMP_TEXT,
    TIMESTAMP_TEXT_ISO,
    first_day_of_month,
    parse_timestamp,
    utc_day,
)
from fieldbook.operators import attach_dimension, rank_by_value, unmatched_rows
from fieldbook.plans import kyc
from fieldbook.session import cut_lineage, source_tag, use_utc
from fieldbook.sources import RawTables, merge_table, read_csv, read_raw, write_table
from fieldbook.sources.schemas import SETTLEMENTS

SUCCESS = "SUCCESS"
AS_OF = dt.date(2026, 1, 1)
#: Text that is an amount: a decimal number, with or without exponent, NaN or an infinity.
AMOUNT_PATTERN = r"(?i)\A\s*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)\s*\z"


def type_settlements(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``settlement_ts`` from 'yyyy-MM-dd HH:mm:ss' text, also with a 'T' separator;
    other text gives NULL."""
    return raw.withColumn(
        "settlement_ts", parse_timestamp("settlement_ts", TIMESTAMP_TEXT, TIMESTAMP_TEXT_ISO, strict=strict)
    )


def load_settlements(
    spark: SparkSession, tables: RawTables, fmt: str = "parquet", strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(typed settlements, typed merchant profiles), both read with declared schemas."""
    use_utc(spark)
    settlements = type_settlements(read_raw(spark, tables, "settlements", fmt, strict), strict)
    return settlements, kyc.load_profiles(spark, tables, fmt, strict)


def import_deliveries(
    spark: SparkSession, path: str, schema: T.StructType = SETTLEMENTS, quarantine: str = "settlements_quarantine"
) -> DataFrame:
    """Settlements from the CSV files of ``path``, whose columns may differ in order and number.

    Columns are matched by header name; those that ``schema`` lacks are kept as text. Rows whose
    ``gross_amount`` is not a number go, with all of their text as delivered, to the table
    ``quarantine``, which shows the rows of the latest import. Texts keep outer blanks, and empty
    ones become NULL.
    """
    use_utc(spark)
    as_text = T.StructType([T.StructField(field.name, T.StringType()) for field in schema])
    delivered = read_csv(spark, path, as_text, multiLine="true", escape='"')
    delivered = delivered.select(*(F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in delivered.columns))
    amount = F.coalesce(F.regexp_like("gross_amount", F.lit(AMOUNT_PATTERN)), F.lit(False))
    write_table(delivered.filter(~amount), quarantine)
    numbers = {field.name: F.col(field.name).try_cast(field.dataType) for field in schema if field.dataType != T.StringType()}
    return type_settlements(delivered.filter(amount).withColumns(numbers))


def enrich(settlements: DataFrame, merchants: DataFrame) -> DataFrame:
    """Settlements joined to profiles on merchant_id, with ``merchant_label`` (name - city,
    NULL city as 'Unknown') and ``net_amount`` = gross - fee."""
    joined = attach_dimension(
        settlements, merchants, "merchant_id",
        ["merchant_name", "city", "risk_score"], defaults={"city": "Unknown"},
    )
    return joined.select(
        *settlements.columns, "merchant_name", "city", "risk_score",
        F.concat_ws(" - ", "merchant_name", "city").alias("merchant_label"),
        (F.col("gross_amount") - F.col("fee_amount")).alias("net_amount"),
    )


def unsettled_merchants(merchants: DataFrame, settlements: DataFrame) -> DataFrame:
    """Profiles with no SUCCESS settlement, including merchants with no settlement."""
    successful = settlements.filter(F.col("settlement_status") == SUCCESS)
    return unmatched_rows(merchants, successful, "merchant_id").select(*merchants.columns)


def _merchant_copies(merchants: DataFrame) -> DataFrame:
    """How many profile rows each merchant id has (an id listed k times joins k times)."""
    return merchants.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("__copies"))


def rank_merchants(settlements: DataFrame, merchants: DataFrame) -> DataFrame:
    """Total net amount and count of SUCCESS settlements per (merchant_id, merchant_label),
    ranked over all merchants by total descending (ties at cents share a rank, gaps after).

    Settlements are summed per merchant before the join, so the join sees one row per
    merchant instead of every settlement, and the hot merchant never skews it.
    """
    per_merchant = (
        settlements.filter(F.col("settlement_status") == SUCCESS)
        .groupBy("merchant_id")
        .agg(
            F.sum(F.col("gross_amount") - F.col("fee_amount")).alias("__net"),
            F.count(F.lit(1)).alias("__rows"),
        )
    )
    labelled = attach_dimension(
        per_merchant, merchants, "merchant_id", ["merchant_name", "city"], defaults={"city": "Unknown"}
    ).withColumn("merchant_label", F.concat_ws(" - ", "merchant_name", "city"))
    totals = labelled.groupBy("merchant_id", "merchant_label").agg(
        F.sum("__net").alias("total_net_amount"), F.sum("__rows").alias("settlement_count")
    )
    return rank_by_value(totals, F.round("total_net_amount", 2), "settlement_rank", materialize=True)


def monthly_net(settlements: DataFrame, merchants: DataFrame) -> DataFrame:
    """Net amount and count of SUCCESS settlements per (merchant_id, UTC month).

    Aggregated per (merchant, month) before meeting the profiles; a merchant id listed k
    times in the profiles counts k times, as the enriched rows would.
    """
    per_month = (
        settlements.filter(F.col("settlement_status") == SUCCESS)
        .withColumn("month", first_day_of_month("settlement_ts"))
        .groupBy("merchant_id", "month")
        .agg(
            F.sum(F.col("gross_amount") - F.col("fee_amount")).alias("__net"),
            F.count(F.lit(1)).alias("__rows"),
        )
    )
    joined = per_month.join(_merchant_copies(merchants), on="merchant_id", how="inner")
    return joined.select(
        "merchant_id", "month",
        (F.col("__net") * F.col("__copies")).alias("net_total"),
        (F.col("__rows") * F.col("__copies")).alias("settlement_count"),
    )


def daily_status_counts(settlements: DataFrame) -> DataFrame:
    """Per UTC day: all settlements, SUCCESS, FAILED, others, and SUCCESS gross volume."""
    status = F.col("settlement_status")
    return (
        settlements.withColumn("day", utc_day("settlement_ts"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("total_count"),
            F.count_if(status == SUCCESS).alias("success_count"),
            F.count_if(status == "FAILED").alias("failed_count"),
            F.count_if(~status.isin(SUCCESS, "FAILED") | status.isNull()).alias("other_count"),
            F.sum(F.when(status == SUCCESS, F.col("gross_amount"))).alias("success_gross"),
        )
    )


def queue_exposure(queue: DataFrame, settlements: DataFrame) -> DataFrame:
    """Each review-queue row with the count and net total of its SUCCESS settlements."""
    per_merchant = (
        settlements.filter(F.col("settlement_status") == SUCCESS)
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("success_count"),
            F.sum(F.col("gross_amount") - F.col("fee_amount")).alias("success_net_total"),
        )
    )
    joined = queue.join(per_merchant, on="merchant_id", how="left")
    return joined.select(
        "merchant_id", "merchant_name", "risk_score", "kyc_status",
        F.coalesce("success_count", F.lit(0)).cast("bigint").alias("success_count"),
        "success_net_total",
    )


def repeat_audit(settlements: DataFrame) -> DataFrame:
    """Per UTC settlement day: rows, distinct settlement ids, ids recorded more than once and
    ids whose records disagree on status.

    Records are first counted per (day, settlement id) - a partial aggregation, so an id
    repeated many times costs one row per map task - and then summed per day.
    """
    per_id = (
        settlements.withColumn("day", utc_day("settlement_ts"))
        .groupBy("day", "settlement_id")
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            (F.min("settlement_status") != F.max("settlement_status")).alias("__conflict"),
        )
    )
    return per_id.groupBy("day").agg(
        F.sum("__rows").alias("row_count"),
        F.count(F.lit(1)).alias("settlement_ids"),
        F.count_if(F.col("__rows") > 1).alias("repeated_ids"),
        F.count_if("__conflict").alias("conflicting_ids"),
    )


STATUS_PRECEDENCE = ("SUCCESS", "FAILED", "PENDING")


def current_settlements(settlements: DataFrame) -> DataFrame:
    """One current row per settlement_id.

    The current record is the latest by ``settlement_ts`` (NULL time oldest). Between
    records of the same time, a final status wins over a pending one and SUCCESS over
    FAILED, since a settlement that succeeded on retry has settled; remaining ties go to
    the smallest values of the other columns, so the choice is deterministic.
    """
    status = F.upper(F.trim("settlement_status"))
    precedence = F.coalesce(
        F.array_position(F.array(*[F.lit(s) for s in STATUS_PRECEDENCE]), status), F.lit(len(STATUS_PRECEDENCE) + 1)
    )
    order = [
        F.col("settlement_ts").desc_nulls_last(), precedence.asc(),
        F.col("gross_amount").asc_nulls_last(), F.col("fee_amount").asc_nulls_last(),
        F.col("merchant_id").asc_nulls_last(), F.col("settlement_status").asc(),
    ]
    w = Window.partitionBy("settlement_id").orderBy(*order)
    return settlements.withColumn("__pos", F.row_number().over(w)).filter("__pos = 1").drop("__pos")


def _settled(current: DataFrame) -> DataFrame:
    """Successful settlements of known merchants, times and amounts, with their ``net``."""
    kept = current.filter(F.col("settlement_status") == SUCCESS)
    kept = kept.dropna(subset=["merchant_id", "settlement_ts", "gross_amount", "fee_amount"])
    return kept.withColumn("net", F.col("gross_amount") - F.col("fee_amount"))


def merchant_statements(current: DataFrame) -> DataFrame:
    """Monthly account statement per merchant over its current settlements: opening balance,
    settlements, reversals (negative amounts), their net and the closing balance, to the cent.

    Months without settlements are filled in between a merchant's first and last one. Settlements
    are summed per month before balances are carried forward, so a merchant has one row a month.
    """
    monthly = (
        _settled(current).groupBy("merchant_id", first_day_of_month("settlement_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("settlement_count"),
            F.count_if(F.col("gross_amount") < 0).alias("reversal_count"),
            F.round(F.sum("net"), 2).alias("net_total"),
        )
    )
    merchant = Window.partitionBy("merchant_id").orderBy("month")
    # each month also stands for the empty ones up to the next
    next_month = F.coalesce(F.lead("month").over(merchant), F.add_months("month", 1))
    balance = F.round(F.sum("net_total").over(merchant.rowsBetween(Window.unboundedPreceding, 0)), 2)
    filled = monthly.withColumns({"closing_balance": balance, "__next": next_month}).select(
        "*", F.posexplode(F.sequence("month", F.add_months("__next", -1), F.expr("INTERVAL 1 MONTH"))).alias("__place", "__month")
    )
    own = F.col("__place") == 0
    opening = F.when(own, F.round(F.col("closing_balance") - F.col("net_total"), 2)).otherwise(F.col("closing_balance"))
    return filled.select(
        "merchant_id", F.col("__month").alias("month"), opening.alias("opening_balance"),
        *(F.when(own, F.col(name)).otherwise(F.lit(0)).alias(name) for name in ("settlement_count", "reversal_count")),
        F.when(own, F.col("net_total")).otherwise(F.lit(0.0)).alias("net_total"),
        "closing_balance",
    )


def merchant_segments(current: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and amount of each merchant's current settlements up to ``as_of``, each
    with a score from 1 to 5: one more than the fifth that the share of worse merchants reaches."""
    merchants = cut_lineage(
        _settled(current).filter(~F.isnan("gross_amount") & ~F.isnan("fee_amount")).groupBy("merchant_id").agg(
            F.datediff(F.lit(as_of), F.max(utc_day("settlement_ts"))).alias("recency_days"),
            F.count(F.lit(1)).alias("settlement_count"),
            F.round(F.sum("net"), 2).alias("net_total"),
        )
    )
    number, scored = merchants.count(), merchants
    for measure, score, descending in (
        ("recency_days", "recency_score", True), ("settlement_count", "frequency_score", False), ("net_total", "amount_score", False),
    ):
        # the rank from the worst on, less one, is the number of merchants that are worse
        scored = rank_by_value(scored, measure, score, descending=descending)
        scored = scored.withColumn(score, (1 + F.floor(5 * (F.col(score) - 1) / F.lit(max(number, 1)))).cast("int"))
    return scored


def unusual_amounts(current: DataFrame, factor: float = 20.0, min_count: int = 10) -> DataFrame:
    """Successful settlements of more than ``factor`` times their merchant's median amount, for
    merchants with at least ``min_count``. The exact median is taken over counts per amount, so a
    merchant costs as much memory as it has different amounts."""
    kept = current.filter(
        (F.col("settlement_status") == SUCCESS) & F.col("merchant_id").isNotNull() & (F.col("gross_amount") > 0) & ~F.isnan("gross_amount")
    )
    usual = kept.groupBy("merchant_id", "gross_amount").agg(F.count(F.lit(1)).alias("__n")).groupBy("merchant_id").agg(
        F.percentile("gross_amount", F.lit(0.5), F.col("__n")).alias("usual_amount"), F.sum("__n").alias("__count")
    )
    usual = cut_lineage(usual.filter(F.col("__count") >= min_count))
    compared = kept.join(usual, "merchant_id").filter(F.col("gross_amount") > factor * F.col("usual_amount"))
    return compared.select(
        "settlement_id", "merchant_id", "settlement_ts", "gross_amount", "usual_amount",
        (F.col("gross_amount") / F.col("usual_amount")).alias("times_usual"),
    )


# ---------------------------------------------------------------- jobs


def settlement_load(spark: SparkSession, base_dir: str) -> DataFrame:
    settlements, _merchants = load_settlements(spark, base_dir)
    return settlements


def publish_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish enriched settlements as ``settlements_enriched``."""
    return write_table(enrich(*load_settlements(spark, base_dir)), "settlements_enriched")


def enriched_settlements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched settlements, not published."""
    return enrich(*load_settlements(spark, base_dir))


def merchants_without_success(spark: SparkSession, base_dir: str) -> DataFrame:
    settlements, merchants = load_settlements(spark, base_dir)
    return unsettled_merchants(merchants, settlements)


def merchant_net_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_merchants(*load_settlements(spark, base_dir))


def publish_monthly_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish monthly net per merchant as ``settlement_monthly_net``."""
    return write_table(monthly_net(*load_settlements(spark, base_dir)), "settlement_monthly_net")


def daily_status(spark: SparkSession, base_dir: str) -> DataFrame:
    settlements, _merchants = load_settlements(spark, base_dir)
    return daily_status_counts(settlements)


def settlement_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    settlements, _merchants = load_settlements(spark, base_dir)
    return repeat_audit(settlements)


def review_queue_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    settlements, _merchants = load_settlements(spark, base_dir)
    return queue_exposure(kyc.screening_queue(spark, base_dir), settlements)


def merge_into_current(spark: SparkSession, incoming: DataFrame, table: str = "settlements_current") -> DataFrame:
    """Upsert ``incoming`` settlement records into table ``table``, which then holds one current
    row per settlement_id over all records merged so far.

    Merging the same records again changes nothing. Only the parts of the table that hold an
    incoming settlement_id are rewritten.
    """
    return merge_table(incoming, table, "settlement_id", current_settlements)


def publish_current_settlements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all settlement records of ``base_dir`` into its table of current settlements,
    ``settlements_current_<tag>``, where the tag names the input folder, so records of
    different sources are never merged into one table."""
    settlements, _merchants = load_settlements(spark, base_dir)
    return merge_into_current(spark, settlements, f"settlements_current_{source_tag(spark, base_dir)}")


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    settlements, _merchants = load_settlements(spark, base_dir)
    return current_settlements(settlements)


def publish_merchant_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish all statements as ``merchant_statements``; a rerun replaces them."""
    return write_table(merchant_statements(_current(spark, base_dir)), "merchant_statements")


def segmented_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    return merchant_segments(_current(spark, base_dir))


def flagged_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return unusual_amounts(_current(spark, base_dir))


# ---------------------------------------------------------------- reference SQL

TYPED_SETTLEMENTS_SQL = """
SELECT settlement_id, merchant_id,
       CAST(coalesce(try_strptime(settlement_ts, '%Y-%m-%d %H:%M:%S'),
                     try_strptime(settlement_ts, '%Y-%m-%dT%H:%M:%S')) AS TIMESTAMP) AS settlement_ts,
       gross_amount, fee_amount, settlement_status
FROM settlements
"""

ENRICHMENT_SQL = f"""
WITH s AS ({TYPED_SETTLEMENTS_SQL})
SELECT s.settlement_id, s.merchant_id, s.settlement_ts, s.gross_amount, s.fee_amount,
       s.settlement_status, m.merchant_name, coalesce(m.city, 'Unknown') AS city, m.risk_score,
       concat_ws(' - ', m.merchant_name, coalesce(m.city, 'Unknown')) AS merchant_label,
       s.gross_amount - s.fee_amount AS net_amount
FROM s JOIN merchants m ON s.merchant_id = m.merchant_id
"""

UNSETTLED_SQL = f"""
WITH p AS ({kyc.TYPED_PROFILES_SQL})
SELECT * FROM p
WHERE NOT EXISTS (SELECT 1 FROM settlements s
                  WHERE s.settlement_status = 'SUCCESS' AND s.merchant_id = p.merchant_id)
"""

RANK_MERCHANTS_SQL = f"""
WITH e AS ({ENRICHMENT_SQL}),
g AS (SELECT merchant_id, merchant_label, SUM(net_amount) AS total_net_amount,
             COUNT(*) AS settlement_count
      FROM e WHERE settlement_status = 'SUCCESS' GROUP BY 1, 2)
SELECT *, CAST(RANK() OVER (ORDER BY round(total_net_amount, 2) DESC NULLS LAST) AS INT)
          AS settlement_rank
FROM g
"""

MONTHLY_NET_SQL = f"""
WITH e AS ({ENRICHMENT_SQL})
SELECT merchant_id, CAST(date_trunc('month', settlement_ts) AS DATE) AS month,
       SUM(net_amount) AS net_total, COUNT(*) AS settlement_count
FROM e WHERE settlement_status = 'SUCCESS' GROUP BY 1, 2
"""

DAILY_STATUS_SQL = f"""
WITH s AS ({TYPED_SETTLEMENTS_SQL})
SELECT CAST(settlement_ts AS DATE) AS day, COUNT(*) AS total_count,
       COUNT(*) FILTER (WHERE settlement_status = 'SUCCESS') AS success_count,
       COUNT(*) FILTER (WHERE settlement_status = 'FAILED') AS failed_count,
       COUNT(*) FILTER (WHERE settlement_status IS NULL
                        OR settlement_status NOT IN ('SUCCESS', 'FAILED')) AS other_count,
       SUM(gross_amount) FILTER (WHERE settlement_status = 'SUCCESS') AS success_gross
FROM s GROUP BY 1
"""

QUEUE_EXPOSURE_SQL = f"""
WITH q AS ({kyc.SCREENING_QUEUE_SQL}),
a AS (SELECT merchant_id, COUNT(*) AS success_count,
             SUM(gross_amount - fee_amount) AS success_net_total
      FROM settlements WHERE settlement_status = 'SUCCESS' GROUP BY 1)
SELECT q.merchant_id, q.merchant_name, q.risk_score, q.kyc_status,
       coalesce(a.success_count, 0) AS success_count, a.success_net_total
FROM q LEFT JOIN a ON q.merchant_id = a.merchant_id
"""

REPEAT_AUDIT_SQL = f"""
WITH s AS ({TYPED_SETTLEMENTS_SQL}),
i AS (SELECT CAST(settlement_ts AS DATE) AS day, settlement_id, COUNT(*) AS n,
             COUNT(DISTINCT settlement_status) AS statuses
      FROM s GROUP BY 1, 2)
SELECT day, SUM(n) AS row_count, COUNT(*) AS settlement_ids,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_ids, COUNT(*) FILTER (WHERE statuses > 1) AS conflicting_ids
FROM i GROUP BY 1
"""

CURRENT_SETTLEMENTS_SQL = f"""
SELECT * EXCLUDE (pos) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY settlement_id ORDER BY settlement_ts DESC NULLS LAST,
         CASE upper(trim(settlement_status)) WHEN 'SUCCESS' THEN 1 WHEN 'FAILED' THEN 2
              WHEN 'PENDING' THEN 3 ELSE 4 END,
         gross_amount ASC NULLS LAST, fee_amount ASC NULLS LAST, merchant_id ASC NULLS LAST,
         settlement_status ASC) AS pos
  FROM ({TYPED_SETTLEMENTS_SQL})) WHERE pos = 1
"""

STATEMENTS_SQL = f"""
WITH k AS (SELECT merchant_id, CAST(date_trunc('month', settlement_ts) AS DATE) AS month, gross_amount,
                  CAST(gross_amount AS DECIMAL(18, 2)) - CAST(fee_amount AS DECIMAL(18, 2)) AS net
           FROM ({CURRENT_SETTLEMENTS_SQL}) WHERE settlement_status = 'SUCCESS' AND merchant_id IS NOT NULL
             AND settlement_ts IS NOT NULL AND gross_amount IS NOT NULL AND fee_amount IS NOT NULL),
m AS (SELECT merchant_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
      FROM k GROUP BY 1),
s AS (SELECT m.merchant_id, m.month, count(k.net) AS settlement_count, count(*) FILTER (k.gross_amount < 0) AS reversal_count,
             coalesce(sum(k.net), 0) AS net_total
      FROM m LEFT JOIN k ON k.merchant_id = m.merchant_id AND k.month = m.month GROUP BY 1, 2),
c AS (SELECT *, sum(net_total) OVER (PARTITION BY merchant_id ORDER BY month) AS closing FROM s)
SELECT merchant_id, month, CAST(closing - net_total AS DOUBLE) AS opening_balance, settlement_count, reversal_count,
       CAST(net_total AS DOUBLE) AS net_total, CAST(closing AS DOUBLE) AS closing_balance
FROM c
"""

SEGMENTS_SQL = f"""
WITH m AS (SELECT merchant_id, CAST(DATE '2026-01-01' - max(CAST(settlement_ts AS DATE)) AS INT) AS recency_days,
                  count(*) AS settlement_count, round(sum(gross_amount - fee_amount), 2) AS net_total
           FROM ({CURRENT_SETTLEMENTS_SQL}) WHERE settlement_status = 'SUCCESS' AND merchant_id IS NOT NULL
             AND settlement_ts IS NOT NULL AND NOT isnan(gross_amount) AND NOT isnan(fee_amount) GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY settlement_count) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY net_total) - 1) // count(*) OVER () AS INT) AS amount_score
FROM m
"""

UNUSUAL_AMOUNTS_SQL = f"""
WITH k AS (SELECT * FROM ({CURRENT_SETTLEMENTS_SQL})
           WHERE settlement_status = 'SUCCESS' AND merchant_id IS NOT NULL AND gross_amount > 0 AND NOT isnan(gross_amount)),
u AS (SELECT merchant_id, median(gross_amount) AS usual_amount FROM k GROUP BY 1 HAVING count(*) >= 10)
SELECT settlement_id, merchant_id, settlement_ts, gross_amount, usual_amount, gross_amount / usual_amount AS times_usual
FROM k JOIN u USING (merchant_id) WHERE gross_amount > 20 * usual_amount
"""
