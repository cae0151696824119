"""Ride hailing: typed rides, loyal customers and their discount, longest rides, top
earning drivers, a ranking of every driver, and the most frequent routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions import first_day_of_month
from fieldbook.operators import flag_members, rank_by_value, top_n
from fieldbook.session import cut_lineage, use_utc
from fieldbook.sources import RawTables, read_raw, write_table

LOYAL_MIN_RIDES = 12
LOYAL_RATE = 0.10
STANDARD_RATE = 0.07


def load_rides(spark: SparkSession, tables: RawTables, fmt: str = "parquet", strict: bool = False) -> DataFrame:
    """Rides as they are, read with the declared schema."""
    use_utc(spark)
    return read_raw(spark, tables, "rides", fmt, strict)


def loyal_customers(rides: DataFrame, n: int = LOYAL_MIN_RIDES) -> DataFrame:
    """Customer ids (NULL included) with at least ``n`` rides having a ride id."""
    counts = rides.groupBy("customer_id").agg(F.count("ride_id").alias("__rides"))
    return counts.filter(F.col("__rides") >= n).select("customer_id")


def apply_discounts(rides: DataFrame, loyal: DataFrame) -> DataFrame:
    """Flag rides of loyal customers (true, else NULL) and attach the discount rate."""
    flagged = flag_members(rides, loyal, "customer_id", "is_loyal")
    rate = F.when(F.col("is_loyal"), F.lit(LOYAL_RATE)).otherwise(F.lit(STANDARD_RATE))
    return flagged.select(*rides.columns, "is_loyal", rate.alias("discount"))


def longest_rides(rides: DataFrame, n: int = 3) -> DataFrame:
    order = [F.col("distance").desc_nulls_last(), F.col("ride_id").asc()]
    return top_n(rides.select("ride_id", "source", "destination", "distance"), n, order)


def driver_totals(rides: DataFrame) -> DataFrame:
    return rides.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("ride_count"), F.sum("earnings").alias("total_earnings")
    )


def top_earners(rides: DataFrame, n: int = 3) -> DataFrame:
    totals = driver_totals(rides).select("driver_id", "total_earnings")
    return top_n(totals, n, [F.col("total_earnings").desc_nulls_last(), F.col("driver_id").asc()])


def driver_rank(rides: DataFrame) -> DataFrame:
    """Every driver ranked by total earnings (descending, NULL last, gaps after ties)."""
    return rank_by_value(driver_totals(rides), "total_earnings", "earnings_rank", materialize=True)


def top_routes(rides: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent (source, destination) routes with their mean distance."""
    routes = rides.groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("ride_count"), F.avg("distance").alias("avg_distance")
    )
    order = [F.col("ride_count").desc(), F.col("source").asc(), F.col("destination").asc_nulls_first()]
    return top_n(routes, n, order)


def customer_retention(rides: DataFrame) -> DataFrame:
    """For the customers of each first month (``cohort_month``), how many ride ``month_no`` months
    later, for every month up to the last with any ride, months without them included."""
    customers = rides.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
    months = customers.agg(F.collect_set(first_day_of_month("requested_at")).alias("months"))
    active = cut_lineage(
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    )
    last = active.agg(F.max("month")).first()[0]
    number = F.months_between("month", "cohort_month").cast("int")
    counts = active.select(F.col("cohort_month").alias("cohort"), number.alias("number"), "active")
    sizes = active.filter(F.col("month") == F.col("cohort_month")).select("cohort_month", F.col("active").alias("cohort_size"))
    later = F.sequence(F.lit(0), F.months_between(F.lit(last), "cohort_month").cast("int"))
    every = sizes.select("cohort_month", F.explode(later).alias("month_no"), "cohort_size")
    found = every.join(counts, (F.col("cohort_month") == F.col("cohort")) & (F.col("month_no") == F.col("number")), "left")
    riding = F.coalesce("active", F.lit(0))
    return found.select(
        "cohort_month", "month_no", "cohort_size", riding.alias("active_customers"), (riding / F.col("cohort_size")).alias("retention")
    )


def pooled_rides(rides: DataFrame, max_wait_minutes: int = 10) -> DataFrame:
    """Pools of rides on one route: the first ride opens a pool, others join it if requested at
    most ``max_wait_minutes`` after it, and the next one opens the next pool.

    A ride after a longer pause always opens a pool. From there on each opening ride leads to the
    next, the first ride beyond its waiting time. These steps are followed in doubling strides, so
    a route without pauses takes a number of rounds that grows with the logarithm of its pools.
    """
    wait, route = max_wait_minutes * 60_000_000, ["source", "destination"]
    known = rides.filter(F.col("destination").isNotNull()).select("ride_id", *route, F.unix_micros("requested_at").alias("at")).distinct()
    order = Window.partitionBy(*route).orderBy("at", "ride_id")
    reached = Window.partitionBy(*route).orderBy("at").rangeBetween(Window.unboundedPreceding, wait)
    placed = cut_lineage(known.select(
        "ride_id", *route,
        F.row_number().over(order).alias("place"),
        (F.count(F.lit(1)).over(reached) + 1).cast("int").alias("next"),
        F.coalesce(F.col("at") - F.lag("at").over(order) > wait, F.lit(True)).alias("opens"),
    ))
    sure = placed.filter("opens").select(*route, "place")
    # steps that end at a ride after a pause, or beyond the last ride, lead to nothing new
    inside = placed.filter(~F.col("opens")).select(*route, F.col("place").alias("next"))
    steps = cut_lineage(placed.select(*route, "place", "next").join(inside, [*route, "next"], "left_semi").select(*route, "place", "next"))
    openers = sure
    while not steps.isEmpty():
        openers = cut_lineage(openers.union(openers.join(steps, [*route, "place"]).select(*route, F.col("next").alias("place"))).distinct())
        further = steps.select(*route, F.col("place").alias("next"), F.col("next").alias("after"))
        steps = cut_lineage(steps.join(further, [*route, "next"]).select(*route, "place", F.col("after").alias("next")))
    marked = placed.join(openers.withColumn("opener", F.lit(True)), [*route, "place"], "left")
    so_far = Window.partitionBy(*route).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    pool = F.last(F.when(F.col("opener"), F.struct("place", "ride_id")), ignorenulls=True).over(so_far)
    pools = marked.select("ride_id", *route, pool.alias("pool"))
    sizes = F.count(F.lit(1)).over(Window.partitionBy(*route, "pool"))
    return pools.select("ride_id", F.col("pool.ride_id").alias("pool_id"), sizes.alias("pool_rides"))


# ---------------------------------------------------------------- jobs


def ride_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_rides(spark, base_dir)


def loyal_customer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return loyal_customers(load_rides(spark, base_dir))


def publish_discounted_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag loyal customers' rides and publish them as ``rides_discounted``."""
    rides = load_rides(spark, base_dir)
    return write_table(apply_discounts(rides, loyal_customers(rides)), "rides_discounted")


def discounted_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides flagged for loyalty with their discount rate, not published."""
    rides = load_rides(spark, base_dir)
    return apply_discounts(rides, loyal_customers(rides))


def three_longest_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    return longest_rides(load_rides(spark, base_dir))


def three_top_earners(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_earners(load_rides(spark, base_dir))


def earnings_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_rank(load_rides(spark, base_dir))


def frequent_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_routes(load_rides(spark, base_dir))


def monthly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_retention(load_rides(spark, base_dir))


def pooling_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return pooled_rides(load_rides(spark, base_dir))


# ---------------------------------------------------------------- reference SQL

LOYAL_SQL = "SELECT customer_id FROM rides GROUP BY 1 HAVING COUNT(ride_id) >= 12"

DISCOUNT_SQL = f"""
WITH l AS ({LOYAL_SQL})
SELECT r.*, CASE WHEN l.customer_id IS NOT NULL THEN TRUE END AS is_loyal,
       CASE WHEN l.customer_id IS NOT NULL THEN CAST(0.10 AS DOUBLE) ELSE CAST(0.07 AS DOUBLE) END
         AS discount
FROM rides r LEFT JOIN l ON r.customer_id = l.customer_id
"""

LONGEST_SQL = """
SELECT ride_id, source, destination, distance FROM rides
ORDER BY distance DESC NULLS LAST, ride_id ASC LIMIT 3
"""

TOP_EARNERS_SQL = """
SELECT driver_id, SUM(earnings) AS total_earnings FROM rides GROUP BY 1
ORDER BY total_earnings DESC NULLS LAST, driver_id ASC LIMIT 3
"""

DRIVER_RANK_SQL = """
SELECT driver_id, COUNT(*) AS ride_count, SUM(earnings) AS total_earnings,
       CAST(RANK() OVER (ORDER BY SUM(earnings) DESC NULLS LAST) AS INT) AS earnings_rank
FROM rides GROUP BY 1
"""

TOP_ROUTES_SQL = """
SELECT source, destination, COUNT(*) AS ride_count, AVG(distance) AS avg_distance FROM rides
GROUP BY 1, 2 ORDER BY ride_count DESC, source ASC, destination ASC NULLS FIRST LIMIT 10
"""

RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', requested_at) AS DATE) AS month
           FROM rides WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
g AS (SELECT cohort_month, count(*) AS cohort_size,
             unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM m)))) AS month_no
      FROM f GROUP BY 1)
SELECT g.cohort_month, CAST(g.month_no AS INT) AS month_no, g.cohort_size, count(m.customer_id) AS active_customers,
       count(m.customer_id) / g.cohort_size AS retention
FROM g LEFT JOIN (f JOIN m USING (customer_id))
  ON f.cohort_month = g.cohort_month AND date_diff('month', f.cohort_month, m.month) = g.month_no
GROUP BY 1, 2, 3
"""

POOLING_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT ride_id, source, destination, requested_at FROM rides WHERE destination IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY source, destination ORDER BY requested_at, ride_id) AS place FROM r),
p AS (SELECT *, ride_id AS pool_id, requested_at AS opened FROM o WHERE place = 1
      UNION ALL
      SELECT o.*, CASE WHEN o.requested_at <= p.opened + INTERVAL 10 MINUTE THEN p.pool_id ELSE o.ride_id END,
             CASE WHEN o.requested_at <= p.opened + INTERVAL 10 MINUTE THEN p.opened ELSE o.requested_at END
      FROM p JOIN o ON o.source = p.source AND o.destination = p.destination AND o.place = p.place + 1)
SELECT ride_id, pool_id, count(*) OVER (PARTITION BY source, destination, pool_id) AS pool_rides FROM p
"""
