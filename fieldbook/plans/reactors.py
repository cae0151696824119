"""Bioreactor runs: typed runs, duration and yield, reactor metadata, yield ranking within
process type, and yield per facility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions import (
    elapsed_seconds,
    first_day_of_month,
    guarded_ratio,
    negative_to_zero,
    parse_timestamp,
)
from fieldbook.operators import attach_dimension, rank_by_value
from fieldbook.session import use_utc
from fieldbook.sources import RawTables, read_raw, write_table

COMPLETED = "COMPLETED"


def type_runs(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse start and end times from 'yyyy-MM-dd HH:mm:ss'; other text gives NULL."""
    return raw.withColumns(
        {"start_ts": parse_timestamp("start_ts", strict=strict), "end_ts": parse_timestamp("end_ts", strict=strict)}
    )


def load_runs(
    spark: SparkSession, tables: RawTables, fmt: str = "parquet", strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(typed runs, reactors), both read with declared schemas."""
    use_utc(spark)
    return type_runs(read_raw(spark, tables, "runs", fmt, strict), strict), read_raw(spark, tables, "reactors", fmt, strict)


def run_metrics(runs: DataFrame) -> DataFrame:
    """Add ``duration_minutes`` (negative to 0.0, NULL kept) and ``yield_pct`` =
    output / input x 100 (NULL for zero or missing input)."""
    minutes = elapsed_seconds("end_ts", "start_ts") / 60.0
    return runs.withColumns(
        {
            "duration_minutes": negative_to_zero(minutes),
            "yield_pct": guarded_ratio(F.col("output_mass"), F.col("input_mass"), None) * 100,
        }
    )


def attach_reactors(runs: DataFrame, reactors: DataFrame) -> DataFrame:
    """Inner join with reactor metadata; NULL facility becomes 'Unknown'; adds
    ``reactor_label`` = name - facility (a NULL name is left out)."""
    joined = attach_dimension(
        runs, reactors, "reactor_id", ["reactor_name", "facility"], defaults={"facility": "Unknown"}
    )
    return joined.withColumn("reactor_label", F.concat_ws(" - ", "reactor_name", "facility"))


def completed_with_yield(df: DataFrame) -> DataFrame:
    return df.filter((F.col("run_status") == COMPLETED) & F.col("yield_pct").isNotNull())


def yield_rank(runs_with_metrics: DataFrame) -> DataFrame:
    """Dense rank of completed runs by yield (descending) within each process type."""
    kept = completed_with_yield(runs_with_metrics).select("run_id", "process_type", "yield_pct")
    return rank_by_value(kept, "yield_pct", "yield_rank", partition_by=["process_type"], dense=True)


def facility_yield(report: DataFrame) -> DataFrame:
    """Completed runs, mean and best yield per facility."""
    return completed_with_yield(report).groupBy("facility").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.avg("yield_pct").alias("avg_yield_pct"),
        F.max("yield_pct").alias("max_yield_pct"),
    )


def monthly_output(metrics: DataFrame) -> DataFrame:
    """Per (reactor_id, month of start): completed runs, their total output mass and mean
    duration in minutes. Runs without a start time have no month and form their own group."""
    done = metrics.filter(F.col("run_status") == COMPLETED)
    return done.groupBy("reactor_id", first_day_of_month("start_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("completed_runs"),
        F.sum("output_mass").alias("total_output_mass"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
    )


def occupancy(runs: DataFrame) -> DataFrame:
    """Hours and greatest number of simultaneous runs per reactor and calendar month.

    Each run adds one at its start and takes one away at its end, within every month it reaches
    into; exact copies count once and runs that don't end after their start are left out. The
    changes are summed per second before they are followed through time, so a reactor's month
    never has more rows than seconds, however many runs there are.
    """
    kept = runs.filter(F.col("reactor_id").isNotNull() & (F.col("end_ts") > F.col("start_ts"))).distinct()
    last = F.col("end_ts") - F.expr("INTERVAL 1 SECOND")
    months = F.sequence(first_day_of_month("start_ts"), first_day_of_month(last), F.expr("INTERVAL 1 MONTH"))
    begin = F.greatest("start_ts", F.col("month").cast("timestamp"))
    end = F.least("end_ts", F.add_months("month", 1).cast("timestamp"))
    change = F.inline(F.array(
        F.struct(F.unix_seconds(begin).alias("at"), F.lit(1).alias("change")),
        F.struct(F.unix_seconds(end).alias("at"), F.lit(-1).alias("change")),
    ))
    parts = kept.select("reactor_id", "start_ts", "end_ts", F.explode(months).alias("month"))
    changes = parts.select("reactor_id", "month", change).groupBy("reactor_id", "month", "at").agg(F.sum("change").alias("change"))
    time = Window.partitionBy("reactor_id", "month").orderBy("at")
    steps = changes.select(
        "reactor_id", "month",
        F.sum("change").over(time.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
        (F.lead("at").over(time) - F.col("at")).alias("seconds"),
    )
    return steps.groupBy("reactor_id", "month").agg(
        (F.sum(F.col("running") * F.col("seconds")) / 3600).alias("run_hours"),
        (F.sum(F.when(F.col("running") > 0, F.col("seconds"))) / 3600).alias("busy_hours"),
        F.max("running").alias("peak_runs"),
    )


def run_report(runs: DataFrame, reactors: DataFrame) -> DataFrame:
    """Runs with their metrics and reactor metadata; other columns of ``runs`` are kept."""
    metrics = run_metrics(runs)
    return attach_reactors(metrics, reactors).select(*metrics.columns, "reactor_name", "facility", "reactor_label")


# ---------------------------------------------------------------- jobs


def reactor_load(spark: SparkSession, base_dir: str) -> DataFrame:
    runs, _reactors = load_runs(spark, base_dir)
    return runs


def runs_with_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed runs with duration and yield, before the reactor join."""
    runs, _reactors = load_runs(spark, base_dir)
    return run_metrics(runs)


def runs_with_reactors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs with metrics joined to reactor metadata, not published."""
    return run_report(*load_runs(spark, base_dir))


def publish_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish runs with metrics and reactor metadata as ``reactor_run_report``."""
    return write_table(run_report(*load_runs(spark, base_dir)), "reactor_run_report")


def run_yield_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    runs, _reactors = load_runs(spark, base_dir)
    return yield_rank(run_metrics(runs))


def yield_per_facility(spark: SparkSession, base_dir: str) -> DataFrame:
    return facility_yield(run_report(*load_runs(spark, base_dir)))


def reactor_month_output(spark: SparkSession, base_dir: str) -> DataFrame:
    runs, _reactors = load_runs(spark, base_dir)
    return monthly_output(run_metrics(runs))


def reactor_month_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    runs, _reactors = load_runs(spark, base_dir)
    return occupancy(runs)


# ---------------------------------------------------------------- reference SQL

TYPED_RUNS_SQL = """
SELECT run_id, reactor_id, process_type,
       CAST(try_strptime(start_ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS start_ts,
       CAST(try_strptime(end_ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS end_ts,
       input_mass, output_mass, run_status
FROM runs
"""

RUN_METRICS_SQL = f"""
WITH r AS ({TYPED_RUNS_SQL}),
d AS (SELECT *, (epoch(end_ts) - epoch(start_ts)) / 60.0 AS m FROM r)
SELECT * EXCLUDE (m),
       CASE WHEN m < 0 THEN 0.0 ELSE m END AS duration_minutes,
       output_mass / NULLIF(input_mass, 0) * 100 AS yield_pct
FROM d
"""

RUN_REPORT_SQL = f"""
WITH r AS ({RUN_METRICS_SQL})
SELECT r.*, x.reactor_name, coalesce(x.facility, 'Unknown') AS facility,
       concat_ws(' - ', x.reactor_name, coalesce(x.facility, 'Unknown')) AS reactor_label
FROM r JOIN reactors x ON r.reactor_id = x.reactor_id
"""

YIELD_RANK_SQL = f"""
WITH r AS ({RUN_METRICS_SQL})
SELECT run_id, process_type, yield_pct,
       CAST(DENSE_RANK() OVER (PARTITION BY process_type ORDER BY yield_pct DESC) AS INT) AS yield_rank
FROM r WHERE run_status = 'COMPLETED' AND yield_pct IS NOT NULL
"""

FACILITY_YIELD_SQL = f"""
WITH r AS ({RUN_REPORT_SQL})
SELECT facility, COUNT(*) AS run_count, AVG(yield_pct) AS avg_yield_pct,
       MAX(yield_pct) AS max_yield_pct
FROM r WHERE run_status = 'COMPLETED' AND yield_pct IS NOT NULL GROUP BY 1
"""

MONTHLY_OUTPUT_SQL = f"""
SELECT reactor_id, CAST(date_trunc('month', start_ts) AS DATE) AS month, COUNT(*) AS completed_runs,
       SUM(output_mass) AS total_output_mass, AVG(duration_minutes) AS avg_duration_minutes
FROM ({RUN_METRICS_SQL}) WHERE run_status = 'COMPLETED' GROUP BY 1, 2
"""

# every instant at which a run starts is checked against all runs of its reactor
OCCUPANCY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({TYPED_RUNS_SQL}) WHERE reactor_id IS NOT NULL AND end_ts > start_ts),
p AS (SELECT reactor_id, run_id, m::DATE AS month, greatest(start_ts, m) AS a, least(end_ts, m + INTERVAL 1 MONTH) AS b
      FROM (SELECT *, unnest(generate_series(date_trunc('month', start_ts), end_ts - INTERVAL 1 SECOND,
                                             INTERVAL 1 MONTH)) AS m FROM r)),
k AS (SELECT p.reactor_id, p.month, p.a, count(*) AS n
      FROM (SELECT DISTINCT reactor_id, month, a FROM p) p
      JOIN p q ON p.reactor_id = q.reactor_id AND p.month = q.month AND q.a <= p.a AND p.a < q.b GROUP BY 1, 2, 3),
u AS (SELECT *, max(b) OVER (PARTITION BY reactor_id, month ORDER BY a, b
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM p)
SELECT u.reactor_id, u.month, sum(epoch(b) - epoch(a)) / 3600 AS run_hours,
       sum(greatest(epoch(b) - greatest(epoch(a), coalesce(epoch(covered), 0)), 0)) / 3600 AS busy_hours,
       any_value(peak) AS peak_runs
FROM u JOIN (SELECT reactor_id, month, max(n) AS peak FROM k GROUP BY 1, 2) USING (reactor_id, month) GROUP BY 1, 2
"""
