"""Plan checks: built-in expressions only, top-k without a full sort, ranks without a
single-task window, and the same results with ANSI mode off or the input repartitioned."""

import pytest
from pyspark.sql import functions as F

from fieldbook.plans import ads, kyc, loans, reactors, rides, settlements, swaps, trips, vitals
from tests.oracle_cases import CASES
from tests.support import same_rows, scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def executed_plan(df):
    """The physical plan Spark picks before running (adaptive execution refines it later)."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf0001():
    return scale_dir("sf0.001")


@pytest.mark.parametrize("job", [j for j, _ in CASES], ids=[j.__name__ for j, _ in CASES])
def test_no_python_in_plans(spark, sf0001, job):
    plan = executed_plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job", [ads.top_spend_campaigns, rides.three_longest_rides, rides.three_top_earners, rides.frequent_routes]
)
def test_top_k_is_take_ordered(spark, sf0001, job):
    assert "TakeOrderedAndProject" in executed_plan(job(spark, sf0001))


@pytest.mark.parametrize("job", [settlements.merchant_net_rank, rides.earnings_rank, reactors.run_yield_rank])
def test_rank_windows_are_partitioned_by_bucket(spark, sf0001, job):
    """Every window of a ranking is split by bucket, except the offsets windows, which order
    the small per-bucket table (at most buckets + 2 rows per group)."""
    plan = executed_plan(job(spark, sf0001))
    windows = [line.strip() for line in plan.splitlines() if line.strip().lstrip("+-: ").startswith("Window [")]
    assert windows
    for line in windows:
        partition, order = line.rsplit("], [", 2)[-2:]
        assert "__rank_bucket" in partition or order.startswith("__rank_bucket"), line


def test_latest_and_top_books_limit_before_shuffle(spark, sf0001):
    for df in (vitals.latest_per_patient(spark, sf0001), loans.category_top_books(spark, sf0001)):
        plan = executed_plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


ANSI_JOBS = [kyc.kyc_load, settlements.settlement_load, vitals.vitals_load, reactors.publish_run_report,
             ads.engagement_metrics, trips.metrics_per_trip, swaps.swap_load, loans.loan_load]


@pytest.mark.parametrize("job", ANSI_JOBS, ids=[j.__name__ for j in ANSI_JOBS])
def test_same_rows_with_ansi_off(spark, job):
    base = scale_dir("odd")
    on = [tuple(r) for r in job(spark, base).collect()]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = [tuple(r) for r in job(spark, base).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    ok, msg = same_rows(on, off)
    assert ok, msg


def test_same_rank_after_repartition(spark):
    base = scale_dir("sf0.01")
    rides_df = rides.load_rides(spark, base)
    once = [tuple(r) for r in rides.driver_rank(rides_df).collect()]
    spread = [tuple(r) for r in rides.driver_rank(rides_df.repartition(7, F.rand(3))).collect()]
    ok, msg = same_rows(once, spread)
    assert ok, msg


def test_hot_merchant_join_is_split_when_not_broadcast(spark):
    """One merchant with a third of all settlements: with broadcasting off, adaptive
    execution splits its join partition (thresholds lowered to fit the test's size)."""
    from fieldbook.sources.schemas import MERCHANTS, SETTLEMENTS

    # made-up merchants and settlements for the test; merchant M0 is the hot key
    merchants = spark.createDataFrame(
        [(f"M{i}", f"Shop {i}", None, "Oslo", 10, "APPROVED", None) for i in range(200)], MERCHANTS
    )
    ts = "2024-01-01 10:00:00"
    rows = [(f"S{i}", "M0" if i % 3 == 0 else f"M{i % 200}", ts, 10.0, 1.0, "SUCCESS") for i in range(30000)]
    typed = settlements.type_settlements(spark.createDataFrame(rows, SETTLEMENTS))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        enriched = settlements.enrich(typed, merchants)
        assert len(enriched.collect()) == 30000
        plan = enriched._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan
