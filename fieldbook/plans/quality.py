"""Checks of the raw fact tables before reports run: repeated ids, missing and unknown references
and unreadable times."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.plans.reactors import type_runs
from fieldbook.plans.settlements import type_settlements
from fieldbook.plans.vitals import type_observations
from fieldbook.session import use_utc
from fieldbook.sources import RawTables, read_raw

#: Fact table, its id and reference columns, the referenced table, and the time column with the
#: function that types it (None if the time arrives typed).
CHECKED = (
    ("settlements", "settlement_id", "merchant_id", "merchants", "settlement_ts", type_settlements),
    ("observations", "observation_id", "patient_id", "patients", "reading_ts", type_observations),
    ("runs", "run_id", "reactor_id", "reactors", "start_ts", type_runs),
    ("impressions", "impression_id", "campaign_id", "campaigns", None, None),
)


def check_table(
    rows: DataFrame, referenced: DataFrame, key: str, reference: str,
    time: str | None = None, typed: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """One row per check of ``rows``: ``check_name``, ``row_count`` and ``failed_count``.

    The table is read once: its rows are counted per id and per reference at the same time, and
    only these counts meet the referenced ids. Repeats in ``referenced`` change nothing.
    """
    unreadable = F.lit(False)
    if time is not None:
        rows = typed(rows.withColumn("__text", F.col(time)))
        unreadable = F.col("__text").isNotNull() & F.col(time).isNull()
    rows = rows.select(F.col(key).alias("id"), F.col(reference).alias("reference"), unreadable.alias("unreadable"))
    counts = rows.groupingSets([["id"], ["reference"]], "id", "reference").agg(
        F.grouping("reference").alias("by_id"), F.count(F.lit(1)).alias("rows"), F.count_if("unreadable").alias("unreadable"),
    )
    known = referenced.select(F.col(reference).alias("known")).distinct()
    joined = counts.join(known, (F.col("by_id") == 0) & (F.col("reference") == F.col("known")), "left")
    by_id, by_reference = F.col("by_id") == 1, F.col("by_id") == 0
    missing, unknown = F.col("reference").isNull(), F.col("reference").isNotNull() & F.col("known").isNull()
    failed = {
        "repeated_id": F.when(by_id, F.col("rows") - 1),
        "missing_reference": F.when(by_reference & missing, F.col("rows")),
        "unknown_reference": F.when(by_reference & unknown, F.col("rows")),
    }
    if time is not None:
        failed["unreadable_time"] = F.when(by_reference, F.col("unreadable"))
    totals = joined.agg(
        F.coalesce(F.sum(F.when(by_reference, F.col("rows"))), F.lit(0)).alias("row_count"),
        *(F.coalesce(F.sum(count), F.lit(0)).alias(name) for name, count in failed.items()),
    )
    return totals.unpivot(["row_count"], list(failed), "check_name", "failed_count").select("check_name", "row_count", "failed_count")


def raw_data_quality(spark: SparkSession, tables: RawTables) -> DataFrame:
    """All checks of all raw fact tables, a row each, also where nothing fails."""
    use_utc(spark)
    checks = [
        check_table(read_raw(spark, tables, name), read_raw(spark, tables, other), key, reference, time, typed)
        .select(F.lit(name).alias("table_name"), "*")
        for name, key, reference, other, time, typed in CHECKED
    ]
    return reduce(DataFrame.union, checks)


def _check_sql(name: str, key: str, reference: str, other: str, time: str | None) -> str:
    layouts = ["%Y-%m-%d %H:%M:%S"] + ["%Y-%m-%dT%H:%M:%S"] * (name == "settlements")
    unreadable = " AND ".join([f"{time} IS NOT NULL", *(f"try_strptime({time}, '{layout}') IS NULL" for layout in layouts)])
    failed = {
        "repeated_id": f"count(*) - count(DISTINCT {key})",
        "missing_reference": f"count(*) FILTER ({reference} IS NULL)",
        "unknown_reference": f"count(*) FILTER ({reference} NOT IN (SELECT {reference} FROM {other} WHERE {reference} IS NOT NULL))",
    } | ({"unreadable_time": f"count(*) FILTER ({unreadable})"} if time else {})
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{check}' AS check_name, count(*) AS row_count, {count} AS failed_count FROM {name}"
        for check, count in failed.items()
    )


DATA_QUALITY_SQL = " UNION ALL ".join(_check_sql(*table[:5]) for table in CHECKED)
