"""Typed readers on CSV files with malformed values, and the overwrite-on-rerun sink."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.plans import kyc, settlements, vitals
from fieldbook.sources import read_raw, write_table
from fieldbook.sources.schemas import MERCHANTS, OBSERVATIONS, SETTLEMENTS


def write_csv(folder, name, header, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
        for line in lines:
            fh.write(line + "\n")
    return path


def test_csv_loaders_bind_declared_schema_and_null_bad_text(spark, scratch_dir):
    # made-up raw files for the test, with deliberately malformed values
    write_csv(scratch_dir, "merchants.csv", ",".join(MERCHANTS.fieldNames()), [
        "M1,Alpha,a@b.co,Oslo,55,PENDING,2024-02-29",
        "M2,Beta,,Bergen,abc,REVIEW,2025-02-30",
        "M3,Gamma,c@d.io,,12,APPROVED,2024/10/28",
    ])
    write_csv(scratch_dir, "settlements.csv", ",".join(SETTLEMENTS.fieldNames()), [
        "S1,M1,2024-08-16T14:48:29,10.5,0.5,SUCCESS",
        "S2,M1,N/A,x,0.5,FAILED",
    ])
    write_csv(scratch_dir, "observations.csv", ",".join(OBSERVATIONS.fieldNames()), [
        "O1,P1,2024-01-01 03:53:28,131.5,err,OK",
    ])
    write_csv(scratch_dir, "patients.csv", "patient_id,care_team", ["P1,Cardio"])
    profiles = {r["merchant_id"]: r for r in kyc.load_profiles(spark, scratch_dir, fmt="csv").collect()}
    assert profiles["M1"]["onboarding_date"] == dt.date(2024, 2, 29)
    assert profiles["M2"]["risk_score"] is None and profiles["M2"]["onboarding_date"] is None
    assert profiles["M3"]["onboarding_date"] is None and profiles["M3"]["city"] is None
    typed, _ = settlements.load_settlements(spark, scratch_dir, fmt="csv")
    got = {r["settlement_id"]: r for r in typed.collect()}
    assert got["S1"]["settlement_ts"] == dt.datetime(2024, 8, 16, 14, 48, 29)
    assert got["S2"]["settlement_ts"] is None and got["S2"]["gross_amount"] is None
    obs, patients = vitals.load_observations(spark, scratch_dir, fmt="csv")
    assert [(r["systolic"], r["heart_rate"]) for r in obs.collect()] == [(131, None)]
    assert patients.count() == 1


def test_parquet_read_prunes_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = read_raw(spark, base, "merchants").select("merchant_id").filter(F.col("risk_score") > 50)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(risk_score), GreaterThan(risk_score,50)]" in plan
    assert "ReadSchema: struct<merchant_id:string,risk_score:int>" in plan


def test_rerun_replaces_table_without_deleting_versions(spark):
    from fieldbook.sources import latest_version, read_published

    first = write_table(spark.range(5).withColumnRenamed("id", "n"), "rerun_check")
    first_path = latest_version(spark, "rerun_check")
    second = write_table(spark.range(3).withColumnRenamed("id", "n"), "rerun_check").count()
    assert (first.count(), second) == (5, 3)
    assert spark.table("rerun_check").count() == 3
    assert read_published(spark, "rerun_check").count() == 3
    assert latest_version(spark, "rerun_check") != first_path
    assert spark.read.parquet(first_path).count() == 5


def test_strict_loaders_fail_on_bad_text(spark, scratch_dir):
    from fieldbook.plans import loans, swaps

    # made-up raw files for the test, each with one malformed value
    write_csv(scratch_dir, "swaps.csv", "swap_id,station_id,swap_date,battery_type,energy_kwh",
              ["1,1,2024-01-05,LFP-48V,1.5", "2,1,2024.01.06,LFP-48V,2.5"])
    write_csv(scratch_dir, "loans.csv", "loan_id,book_id,member_id,borrow_date,return_date,category,branch",
              ["1,1,1,2024-01-01,,Fiction,B1"])
    assert swaps.load_swaps(spark, scratch_dir, fmt="csv").count() == 2
    with pytest.raises(Exception, match="unparsable date: '2024.01.06'"):
        swaps.load_swaps(spark, scratch_dir, fmt="csv", strict=True).collect()
    # an absent value is not bad text: strict mode keeps it as NULL
    assert loans.load_loans(spark, scratch_dir, fmt="csv", strict=True).first()["return_date"] is None


def test_published_job_rerun_replaces_rows(spark):
    from fieldbook.plans import loans
    from fieldbook.sources import latest_version

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = loans.publish_circulation_report(spark, base).count()
    first_path = latest_version(spark, "loan_category_borrows")
    second = loans.publish_circulation_report(spark, base).count()
    assert first == second == spark.table("loan_category_borrows").count()
    assert latest_version(spark, "loan_category_borrows") != first_path


def test_checkpoint_and_stream_folders_come_from_the_session(spark):
    from fieldbook.session import checkpoint_root, cut_lineage, stream_paths

    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir")
    table_a, cp_a = stream_paths(spark, "job", "/data/a")
    table_b, cp_b = stream_paths(spark, "job", "/data/b")
    assert cp_a.startswith(root) and cp_a != cp_b and table_a != table_b
    cut = cut_lineage(spark.range(10).withColumn("sq", F.col("id") * F.col("id")))
    assert cut.count() == 10 and "ExistingRDD" in cut._jdf.queryExecution().executedPlan().toString()


def test_csv_columns_are_bound_by_name(spark, scratch_dir):
    from fieldbook.sources import read_table

    path = write_csv(scratch_dir, "swapped.csv", "extra,email,merchant_id", ["x,a@b.c,M1"])
    row = read_table(spark, path, MERCHANTS, "csv").first()
    assert (row.merchant_id, row.email, row.merchant_name) == ("M1", "a@b.c", None)


def test_versions_are_found_without_success_markers(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for name in ("s1", "s2"):
            rows = spark.createDataFrame([(name, "m", "2024-01-01 00:00:00", 1.0, 0.0, "SUCCESS")], SETTLEMENTS)
            typed = rows.withColumn("settlement_ts", rows["settlement_ts"].cast("timestamp"))
            merged = settlements.merge_into_current(spark, typed, "without_markers")
        assert sorted(row.settlement_id for row in merged.collect()) == ["s1", "s2"]
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_source_tags_do_not_depend_on_the_working_directory(spark, scratch_dir, monkeypatch):
    from fieldbook.session import source_tag

    address = f"file://{scratch_dir}"
    tag = source_tag(spark, address)
    monkeypatch.chdir("/")
    assert source_tag(spark, address) == tag == source_tag(spark, scratch_dir)


def test_loaders_take_a_file_and_schema_per_table(spark, scratch_dir):
    from fieldbook.sources import RawFile

    # made-up settlements with the columns in another order and one column more
    path = write_csv(scratch_dir, "today.csv", "channel,merchant_id,gross_amount,fee_amount,settlement_id,settlement_ts",
                     ["pos,M1,10.0,1.0,S1,2024-05-01 10:00:00"])
    profiles = write_csv(scratch_dir, "profiles.csv", "merchant_id,merchant_name", ["M1,Alpha"])
    schema = T.StructType([*SETTLEMENTS.fields, T.StructField("channel", T.StringType())])
    tables = {"settlements": RawFile(path, schema), "merchants": RawFile(profiles)}
    row = settlements.enrich(*settlements.load_settlements(spark, tables, fmt="csv")).first()
    assert (row.settlement_id, row.channel, row.net_amount) == ("S1", "pos", 9.0)
    assert (row.settlement_status, row.merchant_label) == (None, "Alpha - Unknown")


def test_strict_loaders_fail_on_bad_numbers(spark, scratch_dir):
    # made-up settlement whose amount is malformed on purpose
    write_csv(scratch_dir, "settlements.csv", ",".join(SETTLEMENTS.fieldNames()),
              ["S1,M1,2024-05-01 10:00:00,oops,0.5,SUCCESS"])
    write_csv(scratch_dir, "merchants.csv", ",".join(MERCHANTS.fieldNames()), [])
    assert settlements.load_settlements(spark, scratch_dir, fmt="csv")[0].first()["gross_amount"] is None
    with pytest.raises(Exception, match="(?i)malformed"):
        settlements.load_settlements(spark, scratch_dir, fmt="csv", strict=True)[0].collect()


def test_a_write_based_on_an_old_version_fails(spark):
    from fieldbook.sources import latest_version, read_published

    write_table(spark.range(2), "contested")
    seen = latest_version(spark, "contested")
    write_table(spark.range(3), "contested", replaces=seen)
    with pytest.raises(RuntimeError, match="has changed"):
        write_table(spark.range(9), "contested", replaces=seen)
    assert read_published(spark, "contested").count() == 3 == spark.table("contested").count()


def test_merge_rewrites_only_the_parts_it_touches(spark):
    from fieldbook.sources import latest_version, merge_table

    def largest(rows):
        return rows.groupBy("id").agg(F.max("value").alias("value"))

    def merge(rows):
        merged = merge_table(spark.createDataFrame(rows, "id long, value long"), "merge_check", "id", largest, parts=8)
        return merged.inputFiles(), {row.id: row.value for row in merged.collect()}

    files, rows = merge([(i, 1) for i in range(100)] + [(None, 1), (None, 2)])
    assert rows == dict.fromkeys(range(100), 1) | {None: 2}
    more_files, more_rows = merge([(7, 5), (7, 4), (8, 0)])
    assert more_rows == rows | {7: 5}
    assert 0 < len(set(files) - set(more_files)) <= 2
    assert merge([])[1] == more_rows == {row.id: row.value for row in spark.table("merge_check").collect()}

    def overtaken(rows):
        merge([(1000, 1)])
        return largest(rows)

    with pytest.raises(RuntimeError, match="has changed"):
        merge_table(spark.createDataFrame([(1, 9)], "id long, value long"), "merge_check", "id", overtaken, parts=8)
    assert merge([])[1] == more_rows | {1000: 1}
    assert latest_version(spark, "merge_check")
