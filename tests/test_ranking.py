"""Ranking operators against plain windows and brute force, with ties, NULLs and NaNs."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.operators import best_row, latest_per_key, rank_by_value, single_row, top_n, top_n_per_group

SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("g", T.StringType()), T.StructField("v", T.DoubleType())]
)


def brute_rank(values, dense):
    """Rank by value descending, NULL last, NaN largest, all NaNs equal."""
    def key(x):
        if x is None:
            return (2, 0.0)
        if x != x:
            return (0, 0.0)
        return (1, -x)
    keys = [key(x) for x in values]
    distinct = sorted(set(keys))
    return [
        distinct.index(k) + 1 if dense else sum(1 for o in keys if o < k) + 1
        for k in keys
    ]


def make_rows(seed, n, groups):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        if r < 0.05:
            v = None
        elif r < 0.08:
            v = float("nan")
        else:
            v = float(rng.randint(-20, 60)) / 4  # many ties
        g = rng.choice(groups)
        rows.append((i, g, v))
    return rows


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("buckets", [2, 5, 50])
def test_global_rank_matches_brute_force(spark, dense, buckets):
    rows = make_rows(7 + buckets, 400, ["a"])
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r["id"]: r["rk"] for r in rank_by_value(df, "v", "rk", dense=dense, buckets=buckets).collect()}
    want = dict(zip([r[0] for r in rows], brute_rank([r[2] for r in rows], dense)))
    assert got == want


@pytest.mark.parametrize("dense", [False, True])
def test_grouped_rank_matches_window(spark, dense):
    rows = make_rows(11, 600, ["a", "b", None, "c"])
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r["rk"] for r in rank_by_value(df, "v", "rk", partition_by=["g"], dense=dense, buckets=4).collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    fn = F.dense_rank() if dense else F.rank()
    want = {r["id"]: r["rk"] for r in df.withColumn("rk", fn.over(w)).collect()}
    assert got == want


def test_rank_keeps_columns_and_rows(spark):
    rows = make_rows(3, 50, ["x", "y"])
    df = spark.createDataFrame(rows, SCHEMA)
    out = rank_by_value(df, "v", "rk", partition_by=["g"])
    assert out.columns == ["id", "g", "v", "rk"]
    assert out.count() == 50


def test_rank_on_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert rank_by_value(df, "v", "rk").count() == 0
    assert rank_by_value(df, "v", "rk", partition_by=["g"], dense=True).count() == 0


def test_rank_ascending(spark):
    rows = [(1, "a", 3.0), (2, "a", 1.0), (3, "a", 1.0), (4, "a", None), (5, "a", 2.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r["rk"] for r in rank_by_value(df, "v", "rk", descending=False, buckets=3).collect()}
    assert got == {2: 1, 3: 1, 5: 3, 1: 4, 4: 5}


def test_big_side_window_is_partitioned_by_bucket(spark):
    df = spark.createDataFrame(make_rows(5, 100, ["a"]), SCHEMA)
    plan = rank_by_value(df, "v", "rk", buckets=4)._jdf.queryExecution().executedPlan().toString()
    assert "__rank_bucket" in plan


def test_top_n_and_best_row(spark):
    rows = [(1, "a", 5.0), (2, "b", 5.0), (3, "c", None), (4, "d", 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    order = [F.col("v").desc_nulls_last(), F.col("g").asc()]
    assert [r["id"] for r in top_n(df, 3, order).collect()] == [1, 2, 4]
    assert top_n(df, 0, order).count() == 0
    with pytest.raises(ValueError):
        top_n(df, -1, order)
    assert [r["id"] for r in best_row(df, order).collect()] == [1]
    plan = top_n(df, 3, order)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_single_row_default_only_when_empty(spark):
    schema = T.StructType([T.StructField("city", T.StringType()), T.StructField("avg", T.DoubleType())])
    empty = spark.createDataFrame([], schema)
    assert [tuple(r) for r in single_row(empty, {"city": "", "avg": 0.0}).collect()] == [("", 0.0)]
    null_city = spark.createDataFrame([(None, 3.0)], schema)
    assert [tuple(r) for r in single_row(null_city, {"city": "", "avg": 0.0}).collect()] == [(None, 3.0)]


def test_top_n_per_group_and_latest(spark):
    rows = [(1, "a", 5.0), (2, "a", 7.0), (3, "a", 7.0), (4, "b", None), (5, None, 1.0), (6, None, 2.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    top2 = {(r["g"], r["pos"]): r["id"] for r in top_n_per_group(df, ["g"], order, 2, "pos").collect()}
    assert top2 == {("a", 1): 2, ("a", 2): 3, ("b", 1): 4, (None, 1): 6, (None, 2): 5}
    latest = {r["g"]: (r["id"], r["row_num"]) for r in latest_per_key(df, ["g"], order).collect()}
    assert latest == {"a": (2, 1), "b": (4, 1), None: (6, 1)}


@pytest.mark.parametrize("dense", [False, True])
def test_rank_with_one_value_holding_a_third_of_rows(spark, dense):
    rng = random.Random(5)
    rows = [(i, "a", 0.0 if i % 3 == 0 else float(rng.randint(-50, 50))) for i in range(900)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r["rk"] for r in rank_by_value(df, "v", "rk", dense=dense, buckets=6).collect()}
    want = dict(zip([r[0] for r in rows], brute_rank([r[2] for r in rows], dense)))
    assert got == want


def test_grouped_rank_with_a_dominant_group_reads_its_input_once_more(spark, scratch_dir):
    rng = random.Random(9)
    groups = ["big"] * 30 + ["small", None]
    rows = [(i, rng.choice(groups), float(rng.randint(0, 400))) for i in range(3000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/rows")
    df = spark.read.parquet(f"{scratch_dir}/rows")
    ranked = rank_by_value(df, "v", "rk", partition_by=["g"], dense=True, buckets=16)
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1
    want = df.withColumn("rk", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    assert sorted(map(tuple, ranked.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
