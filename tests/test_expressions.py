"""Column expressions on small hand-built rows, including odd values."""

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.functions import (
    TIMESTAMP_TEXT,
    TIMESTAMP_TEXT_ISO,
    band,
    contains_at_sign,
    elapsed_seconds,
    first_day_of_month,
    first_instant_of_month,
    guarded_ratio,
    negative_to_zero,
    parse_date,
    parse_int_lenient,
    parse_timestamp,
    positive_or_zero,
    strict_email,
    trim_spaces,
)


def one_col(spark, values, dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))


def test_parse_timestamp_layouts(spark):
    df = one_col(spark, ["2024-08-16 14:48:29", "2024-08-16T14:48:29", "N/A", "", None, "2024-02-30 00:00:00"])
    plain = [r[0] for r in df.select(parse_timestamp("x")).collect()]
    both = [r[0] for r in df.select(parse_timestamp("x", TIMESTAMP_TEXT, TIMESTAMP_TEXT_ISO)).collect()]
    assert plain == [dt.datetime(2024, 8, 16, 14, 48, 29), None, None, None, None, None]
    assert both == [dt.datetime(2024, 8, 16, 14, 48, 29)] * 2 + [None] * 4


def test_parse_date_rejects_other_layouts(spark):
    df = one_col(spark, ["2024-10-28", "2024/10/28", "2025-02-30", "2024.02.10", "", None])
    got = [r[0] for r in df.select(parse_date("x")).collect()]
    assert got == [dt.date(2024, 10, 28), None, None, None, None, None]


def test_parse_int_lenient(spark):
    df = one_col(spark, ["131", " 131 ", "131.5", "-7.9", "", "err", "--", None, "1e3", "120d", "0x1p3", "\t7", "+8."])
    got = [r[0] for r in df.select(parse_int_lenient("x")).collect()]
    assert got == [131, 131, 131, -7, None, None, None, None, None, None, None, None, 8]


def test_elapsed_seconds_cuts_each_end_to_whole_seconds(spark):
    schema = T.StructType([T.StructField("a", T.TimestampType()), T.StructField("b", T.TimestampType())])
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000))]
    df = spark.createDataFrame(rows, schema)
    assert df.select(elapsed_seconds("b", "a")).first()[0] == 1


def test_two_clamps_treat_null_differently(spark):
    df = one_col(spark, [-2.0, 0.0, 3.5, None], T.DoubleType())
    keep = [r[0] for r in df.select(negative_to_zero(F.col("x"))).collect()]
    zero = [r[0] for r in df.select(positive_or_zero(F.col("x"))).collect()]
    assert keep == [0.0, 0.0, 3.5, None]
    assert zero == [0.0, 0.0, 3.5, 0.0]


def test_guarded_ratio_policies(spark):
    schema = T.StructType([T.StructField("n", T.DoubleType()), T.StructField("d", T.DoubleType())])
    rows = [(1.0, 4.0), (1.0, 0.0), (1.0, -1.0), (None, 2.0), (1.0, None)]
    df = spark.createDataFrame(rows, schema)
    strict = [r[0] for r in df.select(guarded_ratio(F.col("n"), F.col("d"), None)).collect()]
    zero = [r[0] for r in df.select(guarded_ratio(F.col("n"), F.col("d"), 0.0)).collect()]
    assert strict == [0.25, None, -1.0, None, None]
    assert zero == [0.25, 0.0, 0.0, None, 0.0]


def test_band_first_match_and_null_falls_through(spark):
    df = one_col(spark, [95.0, 80.0, 79.9, 40.0, 0.0, None, float("nan")], T.DoubleType())
    got = [r[0] for r in df.select(band(F.col("x"), [(80.0, "High"), (40.0, "Medium")], "Low")).collect()]
    # NaN is the largest double in Spark, so it reaches the top band
    assert got == ["High", "High", "Medium", "Medium", "Low", "Low", "High"]


def test_month_buckets(spark):
    df = one_col(spark, [dt.date(2024, 2, 29), None], T.DateType())
    got = df.select(first_day_of_month("x"), first_instant_of_month("x")).collect()
    assert got[0][0] == dt.date(2024, 2, 1)
    assert got[0][1] == dt.datetime(2024, 2, 1)
    assert got[1][0] is None and got[1][1] is None


def test_email_rules(spark):
    # made-up addresses for the test, including deliberately malformed ones
    values = [
        " pad@example.com ", "\tuser@example.com", "a b@c.d", "a@@b.c", "name@localhost",
        "no-at-sign", "", "   ", None, "ÜSER@exämple.de",
    ]
    df = one_col(spark, values).select(trim_spaces("x").alias("x"))
    trimmed = [r[0] for r in df.collect()]
    assert trimmed[0] == "pad@example.com" and trimmed[1] == "\tuser@example.com" and trimmed[7] == ""
    strict = [r[0] for r in df.select(strict_email("x")).collect()]
    loose = [r[0] for r in df.select(contains_at_sign("x")).collect()]
    assert strict == [True, True, True, True, False, False, False, False, False, True]
    assert loose == [True, True, True, True, True, False, False, False, False, True]
    assert all(lo for s, lo in zip(strict, loose) if s)


def test_nan_passes_non_negative_filter(spark):
    df = one_col(spark, [float("nan"), -1.0, 0.0, None], T.DoubleType())
    kept = [r[0] for r in df.filter(F.col("x") >= 0).collect()]
    assert len(kept) == 2 and math.isnan(kept[0]) and kept[1] == 0.0


def test_strict_email_counts_any_character(spark):
    # made-up addresses for the test, with a line break inside and at the end
    df = one_col(spark, ["ab\n@c.de", "a@b.c\n", "a@b\n.c", "@b.c", "a@.c", "a@b."])
    assert [r[0] for r in df.select(strict_email("x")).collect()] == [True, True, True, False, False, False]
