"""Join and summary operators on small hand-built tables with NULL and repeated keys."""

from pyspark.sql import types as T

from fieldbook.operators import attach_dimension, flag_members, unmatched_rows
from fieldbook.plans import settlements
from fieldbook.streaming import settlements as settlement_streams
from tests.support import same_rows, scale_dir

FACT = T.StructType([T.StructField("k", T.StringType()), T.StructField("x", T.IntegerType())])
DIM = T.StructType([T.StructField("k", T.StringType()), T.StructField("label", T.StringType()),
                    T.StructField("extra", T.StringType())])


def test_attach_dimension_multiplies_repeated_keys_and_fills_defaults(spark):
    fact = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("z", 4)], FACT)
    dim = spark.createDataFrame([("a", "A", "e"), ("a", None, "e"), ("b", "B", "e"), (None, "N", "e")], DIM)
    got = sorted((tuple(r) for r in attach_dimension(fact, dim, "k", ["label"], {"label": "?"}).collect()), key=str)
    assert got == sorted([("a", 1, "A"), ("a", 1, "?"), ("b", 2, "B")], key=str)


def test_unmatched_rows_ignores_null_keys_on_the_right(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("b", 4)], FACT)
    right = spark.createDataFrame([("a", 9), (None, 9), ("a", 9)], FACT)
    got = sorted((tuple(r) for r in unmatched_rows(left, right, "k").collect()), key=str)
    assert got == sorted([("b", 2), (None, 3), ("b", 4)], key=str)


def test_flag_members_gives_true_or_null(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], FACT)
    members = spark.createDataFrame([("a", 0), (None, 0)], FACT)
    got = {r["x"]: r["member"] for r in flag_members(rows, members, "k", "member").collect()}
    assert got == {1: True, 2: None, 3: None}


def test_stream_ingest_of_a_single_file_table(spark):
    base = scale_dir("sf0.001")
    ingested = [tuple(r) for r in settlement_streams.run_ingest(spark, base).collect()]
    ok, msg = same_rows(ingested, [tuple(r) for r in settlements.settlement_load(spark, base).collect()])
    assert ok, msg


def test_command_line_runner_resolves_and_writes(spark, scratch_dir):
    import os

    import pytest

    from fieldbook import run

    assert run.resolve("swaps.leading_battery").__name__ == "leading_battery"
    assert run.resolve("streaming.settlements.run_ingest").__name__ == "run_ingest"
    with pytest.raises(SystemExit):
        run.resolve("swaps.no_such_job")
    out = os.path.join(scratch_dir, "leading")
    run.main(["swaps.leading_battery", scale_dir("sf0.001"), out])
    assert spark.read.parquet(out).columns == ["battery_type", "total_energy"]
