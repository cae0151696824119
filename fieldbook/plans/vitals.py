"""Patient vitals: typed observations, alert classification, latest reading per patient,
care-team alert summaries, per-patient summaries and heart-rate quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions import parse_int_lenient, parse_timestamp, utc_day
from fieldbook.operators import latest_per_key
from fieldbook.session import use_utc
from fieldbook.sources import RawTables, read_raw, write_table

OBSERVATION_COLUMNS = [
    "observation_id", "patient_id", "reading_ts", "systolic", "heart_rate", "device_status",
]
ALERT_LEVELS = ("Critical", "Warning")


def type_observations(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the all-text observation columns: time from 'yyyy-MM-dd HH:mm:ss', vitals to
    int (spaces ignored, decimals cut toward zero); bad text becomes NULL."""
    return raw.withColumns(
        {
            "reading_ts": parse_timestamp("reading_ts", strict=strict),
            "systolic": parse_int_lenient("systolic", strict),
            "heart_rate": parse_int_lenient("heart_rate", strict),
        }
    )


def load_observations(
    spark: SparkSession, tables: RawTables, fmt: str = "parquet", strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(typed observations, patients), both read with declared schemas."""
    use_utc(spark)
    observations = type_observations(read_raw(spark, tables, "observations", fmt, strict), strict)
    return observations, read_raw(spark, tables, "patients", fmt, strict)


def alert_level(systolic: Column, heart_rate: Column) -> Column:
    """Critical at systolic >= 180 or heart rate >= 130, Warning at >= 140 or >= 100, else
    Normal. A NULL vital fails its own test; two NULL vitals give Normal."""
    return (
        F.when((systolic >= 180) | (heart_rate >= 130), F.lit("Critical"))
        .when((systolic >= 140) | (heart_rate >= 100), F.lit("Warning"))
        .otherwise(F.lit("Normal"))
    )


def classify(df: DataFrame) -> DataFrame:
    return df.withColumn("alert_level", alert_level(F.col("systolic"), F.col("heart_rate")))


def latest_order() -> list[Column]:
    """Latest reading first: greatest time (NULL last), then smallest observation id."""
    return [F.col("reading_ts").desc_nulls_last(), F.col("observation_id").asc_nulls_last()]


def latest_reading(df: DataFrame, helper: str = "row_num") -> DataFrame:
    """Each patient's latest reading (NULL patient ids form one patient)."""
    return latest_per_key(df, ["patient_id"], latest_order(), helper)


def _per_patient_counts(classified: DataFrame, extra_keys: list[Column], alerts_only: bool) -> DataFrame:
    level = F.col("alert_level")
    rows = classified.filter(level.isin(*ALERT_LEVELS)) if alerts_only else classified
    return rows.groupBy("patient_id", *extra_keys).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(level == "Critical").alias("__critical"),
        F.count_if(level == "Warning").alias("__warning"),
        F.sum("heart_rate").alias("__hr_sum"),
        F.count("heart_rate").alias("__hr_n"),
    )


def team_alerts(classified: DataFrame, patients: DataFrame) -> DataFrame:
    """Critical and Warning readings per care team and their mean heart rate.

    Readings are first reduced to one row per patient, so the join with patients moves
    one row per patient rather than every reading. Heart rates are ints, so the sums and
    counts carried through give the exact mean.
    """
    per_patient = _per_patient_counts(classified, [], alerts_only=True)
    joined = per_patient.join(patients.select("patient_id", "care_team"), on="patient_id")
    return joined.groupBy("care_team").agg(
        F.sum("__rows").alias("alert_count"),
        F.try_divide(F.sum("__hr_sum"), F.sum("__hr_n")).alias("avg_heart_rate"),
    )


def daily_team_alerts(classified: DataFrame, patients: DataFrame) -> DataFrame:
    """Readings, Critical and Warning alerts per (care team, UTC day)."""
    per_patient = _per_patient_counts(classified, [utc_day("reading_ts").alias("day")], alerts_only=False)
    joined = per_patient.join(patients.select("patient_id", "care_team"), on="patient_id")
    return joined.groupBy("care_team", "day").agg(
        F.sum("__rows").alias("reading_count"),
        F.sum("__critical").alias("critical_count"),
        F.sum("__warning").alias("warning_count"),
    )


def patient_summary(classified: DataFrame) -> DataFrame:
    """Per patient: readings, Critical and Warning alerts, first and last reading time."""
    level = F.col("alert_level")
    return classified.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(level == "Critical").alias("critical_count"),
        F.count_if(level == "Warning").alias("warning_count"),
        F.min("reading_ts").alias("first_reading_ts"),
        F.max("reading_ts").alias("last_reading_ts"),
    )


def team_heart_rate_quantiles(classified: DataFrame, patients: DataFrame) -> DataFrame:
    """Median and 95th percentile of heart rate per care team, exactly.

    Readings are counted per (patient, heart rate) before the join, so the join moves one
    row per patient and value rather than every reading, and a team's distribution becomes
    a table of (heart rate, count) rows, bounded by the range of heart rates. A running
    count over it gives each quantile as the smallest heart rate whose running count
    reaches q x readings.
    """
    counts = (
        classified.filter(F.col("heart_rate").isNotNull())
        .groupBy("patient_id", "heart_rate")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    joined = counts.join(patients.select("patient_id", "care_team"), on="patient_id")
    per_value = joined.groupBy("care_team", "heart_rate").agg(F.sum("__n").alias("__n"))
    running = Window.partitionBy("care_team").orderBy("heart_rate").rowsBetween(Window.unboundedPreceding, 0)
    team = Window.partitionBy("care_team")
    ranked = per_value.select(
        "care_team", "heart_rate",
        F.sum("__n").over(running).alias("__cum"),
        F.sum("__n").over(team).alias("__total"),
    )

    def quantile(q: float) -> Column:
        reached = F.col("__cum") >= F.lit(q) * F.col("__total")
        return F.min(F.when(reached, F.col("heart_rate"))).cast("double")

    return ranked.groupBy("care_team").agg(
        F.max("__total").alias("reading_count"),
        quantile(0.5).alias("p50_heart_rate"),
        quantile(0.95).alias("p95_heart_rate"),
    )


def alert_episodes(classified: DataFrame) -> DataFrame:
    """Runs of consecutive Critical and Warning readings per patient, in order of time and then
    observation id; re-sent copies count once, and readings without a patient or time not at all.

    All readings of a run have the same number of Normal readings before them, so one running
    count finds the runs. A run is resolved if the patient has a Normal reading after it.
    """
    known = classified.filter(F.col("patient_id").isNotNull() & F.col("reading_ts").isNotNull())
    readings = known.select("patient_id", "reading_ts", "observation_id", "alert_level").distinct()
    normal = (F.col("alert_level") == "Normal").cast("int")
    patient = Window.partitionBy("patient_id")
    so_far = patient.orderBy("reading_ts", "observation_id").rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        readings.withColumns({"__before": F.sum(normal).over(so_far), "__normal": F.sum(normal).over(patient)})
        .filter(F.col("alert_level").isin(*ALERT_LEVELS))
        .groupBy("patient_id", "__before")
        .agg(
            F.min("reading_ts").alias("start_ts"),
            F.max("reading_ts").alias("end_ts"),
            F.count(F.lit(1)).alias("reading_count"),
            # Critical comes first in the alphabet
            F.min("alert_level").alias("peak_level"),
            (F.max("__normal") > F.col("__before")).alias("resolved"),
        )
    )
    number = F.row_number().over(patient.orderBy("__before"))
    return runs.select(
        "patient_id", number.alias("episode_no"), "start_ts", "end_ts", "reading_count", "peak_level", "resolved"
    )


def _classified(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    observations, patients = load_observations(spark, base_dir)
    return classify(observations), patients


# ---------------------------------------------------------------- jobs


def vitals_load(spark: SparkSession, base_dir: str) -> DataFrame:
    observations, _patients = load_observations(spark, base_dir)
    return observations


def publish_alerting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every reading and publish the result as ``vitals_classified``."""
    classified, _patients = _classified(spark, base_dir)
    return write_table(classified, "vitals_classified")


def classified_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with its alert level, not published."""
    classified, _patients = _classified(spark, base_dir)
    return classified


def latest_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    classified, _patients = _classified(spark, base_dir)
    return latest_reading(classified)


def care_team_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_alerts(*_classified(spark, base_dir))


def care_team_daily_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_team_alerts(*_classified(spark, base_dir))


def patient_alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    classified, _patients = _classified(spark, base_dir)
    return patient_summary(classified)


def care_team_heart_rate_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_heart_rate_quantiles(*_classified(spark, base_dir))


def patient_alert_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    classified, _patients = _classified(spark, base_dir)
    return alert_episodes(classified)


# ---------------------------------------------------------------- reference SQL

TYPED_OBSERVATIONS_SQL = """
SELECT observation_id, patient_id,
       CAST(try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS reading_ts,
       TRY_CAST(trunc(TRY_CAST(trim(systolic) AS DOUBLE)) AS INTEGER) AS systolic,
       TRY_CAST(trunc(TRY_CAST(trim(heart_rate) AS DOUBLE)) AS INTEGER) AS heart_rate,
       device_status
FROM observations
"""

CLASSIFIED_SQL = f"""
WITH o AS ({TYPED_OBSERVATIONS_SQL})
SELECT *, CASE WHEN systolic >= 180 OR heart_rate >= 130 THEN 'Critical'
               WHEN systolic >= 140 OR heart_rate >= 100 THEN 'Warning'
               ELSE 'Normal' END AS alert_level
FROM o
"""

LATEST_SQL = f"""
WITH c AS ({CLASSIFIED_SQL})
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY patient_id
                 ORDER BY reading_ts DESC NULLS LAST, observation_id ASC) AS INT) AS row_num
  FROM c) WHERE row_num = 1
"""

TEAM_ALERTS_SQL = f"""
WITH c AS ({CLASSIFIED_SQL})
SELECT p.care_team, COUNT(*) AS alert_count, AVG(c.heart_rate) AS avg_heart_rate
FROM c JOIN patients p ON c.patient_id = p.patient_id
WHERE c.alert_level IN ('Critical', 'Warning')
GROUP BY 1
"""

DAILY_TEAM_ALERTS_SQL = f"""
WITH c AS ({CLASSIFIED_SQL})
SELECT p.care_team, CAST(c.reading_ts AS DATE) AS day, COUNT(*) AS reading_count,
       COUNT(*) FILTER (WHERE alert_level = 'Critical') AS critical_count,
       COUNT(*) FILTER (WHERE alert_level = 'Warning') AS warning_count
FROM c JOIN patients p ON c.patient_id = p.patient_id
GROUP BY 1, 2
"""

PATIENT_SUMMARY_SQL = f"""
WITH c AS ({CLASSIFIED_SQL})
SELECT patient_id, COUNT(*) AS reading_count,
       COUNT(*) FILTER (WHERE alert_level = 'Critical') AS critical_count,
       COUNT(*) FILTER (WHERE alert_level = 'Warning') AS warning_count,
       MIN(reading_ts) AS first_reading_ts, MAX(reading_ts) AS last_reading_ts
FROM c GROUP BY 1
"""

ALERT_EPISODES_SQL = f"""
WITH c AS (SELECT DISTINCT patient_id, reading_ts, observation_id, alert_level FROM ({CLASSIFIED_SQL})
           WHERE patient_id IS NOT NULL AND reading_ts IS NOT NULL),
n AS (SELECT *, row_number() OVER w AS place, row_number() OVER l AS in_kind,
             max(CASE WHEN alert_level = 'Normal' THEN reading_ts::VARCHAR || observation_id END)
               OVER (PARTITION BY patient_id) AS last_normal
      FROM (SELECT *, alert_level = 'Normal' AS fine FROM c)
      WINDOW w AS (PARTITION BY patient_id ORDER BY reading_ts, observation_id),
             l AS (PARTITION BY patient_id, fine ORDER BY reading_ts, observation_id))
SELECT patient_id, CAST(row_number() OVER (PARTITION BY patient_id ORDER BY min(place)) AS INT) AS episode_no,
       min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, count(*) AS reading_count,
       CASE WHEN bool_or(alert_level = 'Critical') THEN 'Critical' ELSE 'Warning' END AS peak_level,
       coalesce(max(last_normal) > max(reading_ts::VARCHAR || observation_id), false) AS resolved
FROM n WHERE NOT fine GROUP BY patient_id, place - in_kind
"""

LATEST_STREAM_SQL = f"SELECT * EXCLUDE (row_num) FROM ({LATEST_SQL})"

TEAM_HEART_RATE_QUANTILES_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}),
v AS (SELECT p.care_team, c.heart_rate, COUNT(*) AS n
      FROM c JOIN patients p ON c.patient_id = p.patient_id
      WHERE c.heart_rate IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, SUM(n) OVER (PARTITION BY care_team ORDER BY heart_rate
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(n) OVER (PARTITION BY care_team) AS total FROM v)
SELECT care_team, CAST(MAX(total) AS BIGINT) AS reading_count,
       CAST(MIN(heart_rate) FILTER (WHERE cum >= 0.5 * total) AS DOUBLE) AS p50_heart_rate,
       CAST(MIN(heart_rate) FILTER (WHERE cum >= 0.95 * total) AS DOUBLE) AS p95_heart_rate
FROM r GROUP BY 1
"""
