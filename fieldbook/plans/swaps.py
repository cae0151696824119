"""Battery swaps: valid swap energy per battery type and month, the leading battery type,
per-month ranking of types, and per-station monthly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions import first_instant_of_month, parse_date
from fieldbook.operators import best_row, single_row
from fieldbook.session import use_utc
from fieldbook.sources import RawTables, read_raw, write_table


def load_swaps(spark: SparkSession, tables: RawTables, fmt: str = "parquet", strict: bool = False) -> DataFrame:
    """Raw swaps with ``swap_date`` parsed from yyyy-MM-dd text (other text gives NULL)."""
    use_utc(spark)
    return read_raw(spark, tables, "swaps", fmt, strict).withColumn("swap_date", parse_date("swap_date", strict=strict))


def add_swap_month(df: DataFrame) -> DataFrame:
    """Add ``swap_month``: the first instant of the swap's month, as a timestamp."""
    return df.withColumn("swap_month", first_instant_of_month("swap_date"))


def valid_swaps(df: DataFrame) -> DataFrame:
    """Swaps with a battery type and energy >= 0 (NaN, the largest double, passes)."""
    return df.filter((F.col("energy_kwh") >= 0) & F.col("battery_type").isNotNull())


def monthly_energy(df: DataFrame) -> DataFrame:
    """Total energy per (battery_type, swap_month)."""
    return df.groupBy("battery_type", "swap_month").agg(
        F.sum("energy_kwh").alias("total_energy_kwh")
    )


def top_battery(monthly: DataFrame) -> DataFrame:
    """The battery type with the largest energy over all months; ('', 0.0) if none."""
    totals = monthly.groupBy("battery_type").agg(F.sum("total_energy_kwh").alias("total_energy"))
    best = best_row(totals, [F.col("total_energy").desc_nulls_last(), F.col("battery_type").asc()])
    return single_row(best, {"battery_type": "", "total_energy": 0.0})


def rank_types_within_month(monthly: DataFrame) -> DataFrame:
    """Dense rank of battery types by total energy within each month.

    Totals are compared at two decimals. The window holds one month's battery types, a
    set bounded by the small battery-type domain, so a per-month window is cheap.
    """
    w = Window.partitionBy("swap_month").orderBy(F.round("total_energy_kwh", 2).desc_nulls_last())
    return monthly.select(
        "swap_month", "battery_type", "total_energy_kwh",
        F.dense_rank().over(w).alias("energy_rank"),
    )


def station_monthly(df: DataFrame) -> DataFrame:
    """Valid swaps and their energy per (station_id, swap_month)."""
    return df.groupBy("station_id", "swap_month").agg(
        F.count(F.lit(1)).alias("swap_count"), F.sum("energy_kwh").alias("total_energy_kwh")
    )


def _valid_monthly_swaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_swaps(add_swap_month(load_swaps(spark, base_dir)))


# ---------------------------------------------------------------- jobs


def swap_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_swaps(spark, base_dir)


def swaps_with_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return add_swap_month(load_swaps(spark, base_dir))


def valid_monthly_swaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return _valid_monthly_swaps(spark, base_dir)


def monthly_energy_per_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly valid energy per battery type, not published."""
    return monthly_energy(_valid_monthly_swaps(spark, base_dir))


def energy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish monthly valid energy per battery type as table ``swap_monthly_energy``."""
    return write_table(monthly_energy(_valid_monthly_swaps(spark, base_dir)), "swap_monthly_energy")


def leading_battery(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_battery(monthly_energy(_valid_monthly_swaps(spark, base_dir)))


def monthly_type_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_types_within_month(monthly_energy(_valid_monthly_swaps(spark, base_dir)))


def station_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_monthly(_valid_monthly_swaps(spark, base_dir))


# ---------------------------------------------------------------- reference SQL

TYPED_SWAPS_SQL = """
SELECT swap_id, station_id,
       CAST(try_strptime(swap_date, '%Y-%m-%d') AS DATE) AS swap_date,
       battery_type, energy_kwh
FROM swaps
"""

SWAP_MONTHLY_ENERGY_SQL = f"""
WITH s AS ({TYPED_SWAPS_SQL})
SELECT battery_type, CAST(date_trunc('month', swap_date) AS TIMESTAMP) AS swap_month,
       SUM(energy_kwh) AS total_energy_kwh
FROM s
WHERE energy_kwh >= 0 AND battery_type IS NOT NULL
GROUP BY 1, 2
"""

TOP_BATTERY_SQL = f"""
WITH m AS ({SWAP_MONTHLY_ENERGY_SQL}),
t AS (SELECT battery_type, SUM(total_energy_kwh) AS total_energy FROM m GROUP BY 1),
b AS (SELECT * FROM t ORDER BY total_energy DESC NULLS LAST, battery_type ASC LIMIT 1)
SELECT battery_type, total_energy FROM b
UNION ALL
SELECT '' AS battery_type, 0.0 AS total_energy WHERE NOT EXISTS (SELECT 1 FROM b)
"""

MONTHLY_TYPE_RANK_SQL = f"""
WITH m AS ({SWAP_MONTHLY_ENERGY_SQL})
SELECT swap_month, battery_type, total_energy_kwh,
       CAST(DENSE_RANK() OVER (PARTITION BY swap_month
                               ORDER BY round(total_energy_kwh, 2) DESC NULLS LAST) AS INT)
         AS energy_rank
FROM m
"""

STATION_MONTHLY_SQL = f"""
WITH s AS ({TYPED_SWAPS_SQL})
SELECT station_id, CAST(date_trunc('month', swap_date) AS TIMESTAMP) AS swap_month,
       COUNT(*) AS swap_count, SUM(energy_kwh) AS total_energy_kwh
FROM s
WHERE energy_kwh >= 0 AND battery_type IS NOT NULL
GROUP BY 1, 2
"""

SWAP_LOAD_SQL = TYPED_SWAPS_SQL

SWAP_MONTH_SQL = f"""
SELECT *, CAST(date_trunc('month', swap_date) AS TIMESTAMP) AS swap_month FROM ({TYPED_SWAPS_SQL})
"""

VALID_SWAPS_SQL = f"SELECT * FROM ({SWAP_MONTH_SQL}) WHERE energy_kwh >= 0 AND battery_type IS NOT NULL"
