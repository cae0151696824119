"""Vaccine batch stability: drop incomplete batches, add stability dates, keep batches in
a potency range, and count release-ready batches.

A batch table has batch_id, product_name, manufacture_date, expiry_date (dates),
potency_pct (double) and release_status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbook.functions import parse_date
from fieldbook.session import use_utc
from fieldbook.sources import RawTables, csv_mode, read_raw, read_table, write_table
from fieldbook.sources.schemas import VACCINE_BATCHES as BATCH_SCHEMA

REQUIRED = ("batch_id", "product_name", "manufacture_date", "expiry_date", "potency_pct")
RELEASED = "RELEASED"
POTENCY_LOW, POTENCY_HIGH = 85.0, 95.0
AS_OF = dt.date(2026, 1, 1)


def type_batches(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse both dates from yyyy-MM-dd; other text gives NULL."""
    return raw.withColumns({c: parse_date(c, strict=strict) for c in ("manufacture_date", "expiry_date")})


def load_batches(
    spark: SparkSession, path: str, fmt: str = "csv", schema: StructType = BATCH_SCHEMA, strict: bool = False
) -> DataFrame:
    """Typed batches of a file."""
    return type_batches(read_table(spark, path, schema, fmt, **csv_mode(fmt, strict)), strict)


def drop_incomplete(batches: DataFrame) -> DataFrame:
    """Drop batches missing an id, product, either date or potency (NaN counts as missing)."""
    return batches.dropna(subset=list(REQUIRED))


def add_stability_dates(batches: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """Add ``shelf_life_days``, ``review_date`` (manufacture + 30 days) and
    ``days_since_manufacture`` counted to ``as_of`` (default: today)."""
    if as_of is None:
        ref = F.current_date()
    elif isinstance(as_of, Column):
        ref = as_of
    else:
        ref = F.lit(as_of)
    return batches.withColumns(
        {
            "shelf_life_days": F.datediff("expiry_date", "manufacture_date"),
            "review_date": F.date_add("manufacture_date", 30),
            "days_since_manufacture": F.datediff(ref, "manufacture_date"),
        }
    )


def within_potency(batches: DataFrame, low: float = POTENCY_LOW, high: float = POTENCY_HIGH) -> DataFrame:
    return batches.filter(F.col("potency_pct").between(low, high))


def release_ready_count(batches: DataFrame) -> DataFrame:
    """One row: batches RELEASED with a known potency (0 on empty input)."""
    ready = (F.col("release_status") == RELEASED) & F.col("potency_pct").isNotNull()
    return batches.agg(F.count_if(ready).alias("batch_count"))


def publish_stability_review(batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Clean, date and range-check batches; publish them as ``batch_stability_review``."""
    reviewed = within_potency(add_stability_dates(drop_incomplete(batches), as_of))
    return write_table(reviewed, "batch_stability_review")


def potency_outlook(batches: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Released batches that expire after ``as_of``, with the potency to expect on that day.

    ``daily_loss`` is what a product loses per day of age: minus the slope of the least-squares
    line through all of its complete batches, null if these have the same age. Exact copies count
    once.
    """
    complete = batches.distinct().dropna(subset=[name for name in REQUIRED if name != "batch_id"])
    age = F.datediff(F.lit(as_of), "manufacture_date")
    losses = complete.groupBy("product_name").agg((-F.regr_slope("potency_pct", age)).alias("daily_loss"))
    left = F.datediff("expiry_date", F.lit(as_of))
    released = complete.filter((F.col("release_status") == RELEASED) & (left > 0)).withColumn("days_left", left)
    return released.join(losses, "product_name").select(
        "batch_id", "product_name", "expiry_date", "potency_pct", "daily_loss", "days_left",
        (F.col("potency_pct") - F.col("daily_loss") * F.col("days_left")).alias("expected_potency"),
    )


def batch_outlook(spark: SparkSession, tables: RawTables) -> DataFrame:
    """Potency outlook of the raw batches as of the start of 2026."""
    use_utc(spark)
    return potency_outlook(type_batches(read_raw(spark, tables, "vaccine_batches")))


POTENCY_OUTLOOK_SQL = """
WITH b AS (SELECT DISTINCT * REPLACE (CAST(try_strptime(manufacture_date, '%Y-%m-%d') AS DATE) AS manufacture_date,
                                      CAST(try_strptime(expiry_date, '%Y-%m-%d') AS DATE) AS expiry_date)
           FROM vaccine_batches),
k AS (SELECT *, DATE '2026-01-01' - manufacture_date AS age FROM b
      WHERE product_name IS NOT NULL AND manufacture_date IS NOT NULL AND expiry_date IS NOT NULL
        AND potency_pct IS NOT NULL AND NOT isnan(potency_pct)),
m AS (SELECT product_name, avg(age) AS x, avg(potency_pct) AS y FROM k GROUP BY 1),
l AS (SELECT product_name, -sum((age - x) * (potency_pct - y)) / nullif(sum((age - x) * (age - x)), 0) AS daily_loss
      FROM k JOIN m USING (product_name) GROUP BY 1)
SELECT batch_id, product_name, expiry_date, potency_pct, daily_loss,
       CAST(expiry_date - DATE '2026-01-01' AS INT) AS days_left,
       potency_pct - daily_loss * (expiry_date - DATE '2026-01-01') AS expected_potency
FROM k JOIN l USING (product_name) WHERE release_status = 'RELEASED' AND expiry_date > DATE '2026-01-01'
"""
