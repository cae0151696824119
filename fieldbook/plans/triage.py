"""Emergency triage: wait minutes per case, the priority queue, mean wait per department
and the departments with active cases.

A case table has case_id, department, arrival_time, doctor_start_time (text
'yyyy-MM-dd HH:mm:ss' or timestamps), priority and status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fieldbook.functions import elapsed_seconds, negative_to_zero, parse_timestamp
from fieldbook.session import use_utc
from fieldbook.sources import RawTables, read_raw, read_table, write_table
from fieldbook.sources.schemas import TRIAGE_CASES as CASE_SCHEMA

PRIORITY_LEVELS = ("Critical", "High")
ACTIVE = "ACTIVE"
URGENCY = ("Critical", "High", "Low")


def load_cases(
    spark: SparkSession, path: str, fmt: str = "csv", schema: StructType = CASE_SCHEMA, strict: bool = False
) -> DataFrame:
    """Cases of a file, both times parsed from 'yyyy-MM-dd HH:mm:ss'; other text gives NULL."""
    times = {c: parse_timestamp(c, strict=strict) for c in ("arrival_time", "doctor_start_time")}
    return read_table(spark, path, schema, fmt).withColumns(times)


def _time(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, StringType):
        return parse_timestamp(name)
    return F.col(name).cast("timestamp")


def compute_wait_minutes(cases: DataFrame) -> DataFrame:
    """Add ``wait_minutes`` from arrival to doctor start; negative becomes 0.0, an unknown
    time leaves NULL."""
    minutes = elapsed_seconds(_time(cases, "doctor_start_time"), _time(cases, "arrival_time")) / 60.0
    return cases.withColumn("wait_minutes", negative_to_zero(minutes))


def priority_cases(with_wait: DataFrame) -> DataFrame:
    """Critical and High cases with a known wait."""
    return with_wait.filter(F.col("priority").isin(*PRIORITY_LEVELS) & F.col("wait_minutes").isNotNull())


def average_wait_by_department(with_wait: DataFrame) -> DataFrame:
    return with_wait.groupBy("department").agg(F.avg("wait_minutes").alias("avg_wait_minutes"))


def active_departments(cases: DataFrame) -> DataFrame:
    """Distinct departments with an ACTIVE case, ascending (NULL first)."""
    return (
        cases.filter(F.col("status") == ACTIVE)
        .select("department")
        .distinct()
        .orderBy(F.col("department").asc_nulls_first())
    )


def overtaken_cases(cases: DataFrame) -> DataFrame:
    """Cases that less urgent ones of their department overtook: these arrived later and were seen
    earlier. ``overtaken_by`` counts them all. Exact copies count once.

    Whoever overtakes a case arrives while it waits. Time is cut into blocks of 1, 2, 4, ...
    seconds, and any waiting time is made up of at most two blocks of each size. Every case is
    listed under the block of each size that it arrives in, and looks up the blocks of its own
    waiting time: within a block, sorted by the time seen, a running count tells how many were
    seen before. So rows grow with the cases and the logarithm of the longest wait, never with
    the pairs of cases, and a block never holds more than that much of a department's time.
    """
    waits = cases.distinct().select(
        "case_id", "department", "priority",
        F.unix_seconds(_time(cases, "arrival_time")).alias("came"),
        F.unix_seconds(_time(cases, "doctor_start_time")).alias("seen"),
    ).filter(F.col("priority").isin(*URGENCY) & F.col("department").isNotNull() & (F.col("seen") >= F.col("came")))
    longest = waits.agg(F.max(F.col("seen") - F.col("came"))).first()[0] or 0
    sizes = [2**k for k in range(longest.bit_length())] or [1]

    def blocks(size: int) -> list[Column]:
        """The blocks of ``size`` seconds that the waiting time needs, null where it needs none."""
        low, high = F.ceil((F.col("came") + 1) / size), F.floor(F.col("seen") / size)
        odd = low % 2 != 0
        after = low + odd.cast("int")
        return [F.when((low < high) & odd, low), F.when((after < high) & (high % 2 != 0), high - 1)]

    def block(size: int, number: Column) -> Column:
        return F.struct(F.lit(size).cast("long").alias("size"), number.alias("block"))

    urgent = waits.filter(F.col("priority") != URGENCY[2]).select(
        "*", F.inline(F.array(*(block(size, number) for size in sizes for number in blocks(size)))),
    ).filter(F.col("block").isNotNull())
    others = waits.filter(F.col("priority") != URGENCY[0]).select(
        "department", "priority", "seen", F.inline(F.array(*(block(size, F.floor(F.col("came") / size)) for size in sizes)))
    )
    counted = others.groupBy("department", "size", "block", "seen").agg(
        F.count(F.lit(1)).alias("others"), F.count_if(F.col("priority") == URGENCY[2]).alias("low")
    )
    both = urgent.unionByName(counted, allowMissingColumns=True)
    # at equal times cases come before the counts, as overtaking means being seen strictly earlier
    before = Window.partitionBy("department", "size", "block").orderBy("seen", F.col("others").asc_nulls_first())
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    less_urgent = F.when(F.col("priority") == URGENCY[0], F.sum("others").over(before)).otherwise(F.sum("low").over(before))
    found = both.withColumn("__by", less_urgent).filter(F.col("case_id").isNotNull() & (F.col("__by") > 0))
    wait = (F.col("seen") - F.col("came")) / 60
    return found.groupBy("case_id", "department", "priority", wait.alias("wait_minutes")).agg(F.sum("__by").alias("overtaken_by"))


def publish_priority_queue(cases: DataFrame) -> DataFrame:
    """Publish the priority queue as ``triage_priority_queue``."""
    queue = priority_cases(compute_wait_minutes(cases)).select(
        "case_id", "department", "priority", "status", "wait_minutes"
    )
    return write_table(queue, "triage_priority_queue")


def passed_over_cases(spark: SparkSession, tables: RawTables) -> DataFrame:
    """Overtaken cases of the raw case table."""
    use_utc(spark)
    return overtaken_cases(read_raw(spark, tables, "triage_cases"))


OVERTAKEN_SQL = """
WITH c AS (SELECT DISTINCT * REPLACE (try_strptime(arrival_time, '%Y-%m-%d %H:%M:%S') AS arrival_time,
                                      try_strptime(doctor_start_time, '%Y-%m-%d %H:%M:%S') AS doctor_start_time)
           FROM triage_cases),
k AS (SELECT *, list_position(['Critical', 'High', 'Low'], priority) AS urgency FROM c
      WHERE doctor_start_time >= arrival_time AND priority IN ('Critical', 'High', 'Low'))
SELECT a.case_id, a.department, a.priority,
       (epoch(a.doctor_start_time) - epoch(a.arrival_time)) / 60 AS wait_minutes, count(*) AS overtaken_by
FROM k a JOIN k b ON a.department = b.department AND b.urgency > a.urgency
     AND b.arrival_time > a.arrival_time AND b.doctor_start_time < a.doctor_start_time
GROUP BY ALL
"""
