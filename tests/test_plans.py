"""Job semantics on small hand-built tables with odd rows (NULLs, repeats, ties, NaN)."""

import datetime as dt
import math

from pyspark.sql import types as T

from fieldbook.plans import (
    deliveries,
    kyc,
    loans,
    rides,
    settlements,
    swaps,
    triage,
    trips,
    vitals,
)
from fieldbook.sources.schemas import MERCHANTS, OBSERVATIONS, RIDES, SETTLEMENTS, SWAPS


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_triage_waits_queue_and_means(spark):
    # made-up triage cases for the test: over midnight, at once, seen before arrival, never seen
    data = [
        ("night", "Burns", "2024-02-28 23:50:00", "2024-02-29 00:20:30", "Critical", "CLOSED"),
        ("at once", "Burns", "2024-02-29 07:00:00", "2024-02-29 07:00:00", "High", "CLOSED"),
        ("early", "Eyes", "2024-03-01 12:00:00", "2024-03-01 11:00:00", "Low", "ACTIVE"),
        ("left", "Eyes", "2024-03-01 12:00:00", "left", "High", "ACTIVE"),
        ("no ward", None, "2024-03-01 12:00:00", "2024-03-01 12:06:00", "high", "ACTIVE"),
    ]
    cases = spark.createDataFrame(data, triage.CASE_SCHEMA)
    waits = triage.compute_wait_minutes(cases)
    assert {r["case_id"]: r["wait_minutes"] for r in waits.collect()} == {
        "night": 30.5, "at once": 0.0, "early": 0.0, "left": None, "no ward": 6.0,
    }
    assert sorted(r["case_id"] for r in triage.priority_cases(waits).collect()) == ["at once", "night"]
    means = {r["department"]: r["avg_wait_minutes"] for r in triage.average_wait_by_department(waits).collect()}
    assert means == {"Burns": 15.25, "Eyes": 0.0, None: 6.0}
    assert [r[0] for r in triage.active_departments(cases).collect()] == [None, "Eyes"]


def test_delivery_delays_and_worst_cases(spark):
    # made-up delivery orders for the test; the partner with the most delay has no late order
    data = [("slow", "Zip", "2024-05-31 22:00:00", "2024-06-01 01:15:00", "rain")]
    data += [(f"some {i}", "Ant", "2024-06-01 08:00:00", "2024-06-01 09:45:00", "queue") for i in range(2)]
    data += [("early", "Ant", "2024-06-01 08:00:00", "2024-06-01 07:59:59", "rain")]
    orders = spark.createDataFrame(data, deliveries.ORDER_COLUMNS)
    with_delay = deliveries.compute_delay(orders)
    assert {r["order_id"]: r["delay_hours"] for r in with_delay.collect()} == {
        "slow": 3.25, "some 0": 1.75, "some 1": 1.75, "early": 0.0,
    }
    assert [r["order_id"] for r in deliveries.delayed_orders(with_delay, 1.75).collect()] == ["slow"]
    assert rows(deliveries.worst_partner(with_delay)) == [("Ant", 3.5)]
    assert rows(deliveries.worst_reason(with_delay)) == [("queue", 1.75)]


def test_delivery_null_reason_can_win_and_empty_gives_no_row(spark):
    # made-up delivery orders for the test, one with an unparsable time
    data = [("O1", "P", "2025-12-01 10:00:00", "2025-12-01 20:00:00", None),
            ("O2", "P", "2025-12-01 10:00:00", "not recorded", "Traffic")]
    with_delay = deliveries.compute_delay(spark.createDataFrame(data, deliveries.ORDER_COLUMNS))
    assert rows(deliveries.worst_reason(with_delay)) == [(None, 10.0)]
    empty = with_delay.limit(0)
    assert deliveries.worst_partner(empty).count() == 0


def test_kyc_riskiest_city_variants(spark):
    # made-up profiles for the test
    data = [
        ("M1", "A", "a@b.co", "Oslo", 50, "PENDING", "2024-01-01"),
        ("M2", "B", "a@b.co", None, 90, "REVIEW", "2024-01-01"),
        ("M3", "C", "a@b.co", "Oslo ", 50, "REVIEW", "bad"),
        ("M4", "D", "a@b.co", "Bergen", None, "pending", None),
    ]
    df = kyc.riskiest_city(spark.createDataFrame(data, MERCHANTS), require_both=True)
    assert rows(df) == [("Oslo", 50.0)]
    loose = kyc.riskiest_city(spark.createDataFrame(data, MERCHANTS), require_both=False)
    assert rows(loose) == [(None, 90.0)]
    empty = spark.createDataFrame([], MERCHANTS)
    assert rows(kyc.riskiest_city(empty)) == [("", 0.0)]
    assert rows(kyc.risk_statistics(empty)) == [(None, None, None, 0)]


def test_kyc_review_queue_is_exact_about_status_and_score(spark):
    # made-up profiles for the test
    data = [
        ("M1", "A", " x@y.io ", "Oslo", 40, "PENDING", "2024-01-01"),
        ("M2", "B", "x@y.io", "Oslo", 80, "Review ", "2024-01-01"),
        ("M3", "C", "x@y.io", "Oslo", 81, "REVIEW", "2024-01-01"),
        ("M4", "D", "x@localhost", "Oslo", 60, "REVIEW", "2024-01-01"),
        ("M5", "E", "x@y.io", "Oslo", None, "REVIEW", "2024-01-01"),
        ("M1", "A", " x@y.io ", "Oslo", 40, "PENDING", "2024-01-01"),
    ]
    profiles = spark.createDataFrame(data, MERCHANTS)
    queue = kyc.review_queue(kyc.valid_emails(profiles))
    assert sorted((r["merchant_id"], r["email"]) for r in queue.collect()) == [("M1", "x@y.io"), ("M1", "x@y.io")]
    loose = kyc.valid_emails(profiles, strict=False)
    assert loose.count() == 6
    only_io = kyc.valid_emails(profiles, pattern=r"\.io$")
    assert sorted(r["merchant_id"] for r in only_io.collect()) == ["M1", "M1", "M2", "M3", "M5"]


def test_settlement_rank_ties_at_cents_and_duplicate_merchants(spark):
    # made-up merchants and settlements for the test
    merchants = spark.createDataFrame(
        [("M1", "One", None, None, 10, "APPROVED", None), ("M2", "Two", None, "Rome", 10, "APPROVED", None),
         ("M2", "Two", None, "Milan", 10, "APPROVED", None), ("M3", None, None, "Nice", 1, "REVIEW", None)],
        MERCHANTS,
    )
    settled = spark.createDataFrame(
        [("S1", "M1", "2024-01-01 00:00:00", 10.10, 0.10, "SUCCESS"),
         ("S2", "M2", "2024-01-01 00:00:00", 10.0, 0.0, "SUCCESS"),
         ("S3", "M3", "2024-01-01 00:00:00", 5.0, None, "SUCCESS"),
         ("S4", "M3", "2024-01-01 00:00:00", 50.0, 1.0, "success"),
         ("S5", None, "2024-01-01 00:00:00", 99.0, 0.0, "SUCCESS"),
         ("S6", "M9", "2024-01-01 00:00:00", 99.0, 0.0, "SUCCESS")],
        SETTLEMENTS,
    )
    typed = settlements.type_settlements(settled)
    ranked = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rows(settlements.rank_merchants(typed, merchants))}
    assert set(ranked) == {("M1", "One - Unknown"), ("M2", "Two - Rome"), ("M2", "Two - Milan"), ("M3", "Nice")}
    assert ranked[("M1", "One - Unknown")][2] == 1 and ranked[("M2", "Two - Rome")][2] == 1
    assert ranked[("M2", "Two - Milan")][2] == 1
    assert ranked[("M3", "Nice")] == (None, 1, 4)
    unsettled = settlements.unsettled_merchants(merchants, typed)
    assert unsettled.count() == 0


def test_vitals_classification_and_latest(spark):
    # made-up vital readings for the test
    data = [
        ("O1", "P1", "2024-01-01 10:00:00", "185", None, "OK"),
        ("O2", "P1", "2024-01-02 10:00:00", None, None, "OK"),
        ("O3", "P1", "invalid", "100", "131.5", "OK"),
        ("O4", "P2", None, " 141 ", "err", "FAULT"),
        ("O0", "P2", None, "--", "99", "OK"),
        ("O5", None, "2024-01-01 00:00:00", "", "", "OK"),
    ]
    typed = vitals.type_observations(spark.createDataFrame(data, OBSERVATIONS))
    classified = vitals.classify(typed)
    levels = {r["observation_id"]: r["alert_level"] for r in classified.collect()}
    assert levels == {
        "O1": "Critical", "O2": "Normal", "O3": "Critical", "O4": "Warning", "O0": "Normal", "O5": "Normal",
    }
    latest = {r["patient_id"]: (r["observation_id"], r["row_num"]) for r in vitals.latest_reading(classified).collect()}
    assert latest == {"P1": ("O2", 1), "P2": ("O0", 1), None: ("O5", 1)}


def test_swaps_nan_wins_and_empty_default(spark):
    # made-up swaps for the test: NaN energy, a dotted date, a NULL type, a negative energy
    data = [
        (1, 1, "2024-01-05", "SSB-60V", float("nan")),
        (2, 1, "2024-01-06", "LFP-48V", 5.0),
        (3, 2, "2024.01.06", "LFP-48V", 1.0),
        (4, 2, "2024-02-06", None, 9.0),
        (5, 2, "2024-02-06", "lfp-48v", -1.0),
    ]
    raw = spark.createDataFrame(data, SWAPS).withColumn("swap_date", swaps.parse_date("swap_date"))
    typed = swaps.add_swap_month(swaps.valid_swaps(raw))
    monthly = swaps.monthly_energy(typed)
    months = {(r[0], r[1]): r[2] for r in rows(monthly)}
    assert months[("LFP-48V", None)] == 1.0 and months[("LFP-48V", dt.datetime(2024, 1, 1))] == 5.0
    best = rows(swaps.top_battery(monthly))
    assert best[0][0] == "SSB-60V" and math.isnan(best[0][1])
    assert rows(swaps.top_battery(monthly.limit(0))) == [("", 0.0)]


def test_loans_days_and_top_books(spark):
    schema = T.StructType([T.StructField(c, t) for c, t in [
        ("book_id", T.LongType()), ("member_id", T.LongType()), ("borrow_date", T.DateType()),
        ("return_date", T.DateType()), ("category", T.StringType())]])
    d = dt.date
    # made-up loans for the test: a back-dated loan and an unreturned one
    data = [
        (1, 10, d(2024, 1, 1), d(2024, 1, 5), "A"), (1, 11, d(2024, 1, 1), d(2024, 1, 1), "A"),
        (2, 10, d(2024, 1, 1), d(2024, 1, 3), "A"), (3, 10, d(2024, 1, 5), d(2024, 1, 1), "A"),
        (4, 12, d(2024, 1, 1), None, None), (5, 12, d(2024, 1, 1), d(2024, 1, 2), None),
    ]
    valid = loans.valid_loans(spark.createDataFrame(data, schema))
    assert valid.count() == 4
    top = rows(loans.top_books_per_category(valid))
    assert sorted(top, key=str) == sorted([("A", 1, 1, 2), ("A", 2, 2, 1), (None, 1, 5, 1)], key=str)
    assert rows(loans.top_category(loans.category_borrows(valid))) == [("A", 3)]
    activity = {r["member_id"]: (r["loan_count"], r["distinct_books"]) for r in loans.member_activity(valid).collect()}
    assert activity == {10: (2, 2), 11: (1, 1), 12: (1, 1)}


def test_ride_discounts_null_customer_never_loyal(spark):
    ts = dt.datetime(2024, 1, 1)
    # made-up rides for the test: three without a customer, one customer with three rides
    data = [(i, None, 1, ts, "X", "Y", 1.0, 1.0) for i in range(3)] + [(10, 7, 2, ts, "X", None, 2.0, 3.0)] * 3
    rides_df = spark.createDataFrame(data, RIDES)
    loyal = rides.loyal_customers(rides_df, 3)
    assert sorted(rows(loyal), key=str) == sorted([(None,), (7,)], key=str)
    flagged = rows(rides.apply_discounts(rides_df, loyal).select("customer_id", "is_loyal", "discount"))
    assert sorted(flagged, key=str) == sorted([(None, None, 0.07)] * 3 + [(7, True, 0.10)] * 3, key=str)
    routes = rows(rides.top_routes(rides_df, 10))
    assert routes == [("X", None, 3, 2.0), ("X", "Y", 3, 1.0)]


def test_settlement_upsert_is_idempotent_and_order_free(spark):
    # made-up settlement records for the test
    recs = [
        ("S1", "M1", "2024-01-01 10:00:00", 10.0, 1.0, "FAILED"),
        ("S1", "M1", "2024-01-01 10:00:00", 10.0, 1.0, "SUCCESS"),
        ("S2", "M2", "2024-01-01 10:00:00", 5.0, 0.0, "PENDING"),
        ("S2", "M2", "2024-01-02 10:00:00", 5.0, 0.0, "FAILED"),
        ("S3", "M3", None, 1.0, None, "SUCCESS"),
        ("S3", "M3", None, 1.0, None, "SUCCESS"),
    ]
    typed = settlements.type_settlements(spark.createDataFrame(recs, SETTLEMENTS))
    table = "upsert_check"
    settlements.merge_into_current(spark, typed.filter("settlement_id = 'S2'"), table)
    settlements.merge_into_current(spark, typed, table)
    merged = settlements.merge_into_current(spark, typed, table)
    once = sorted(rows(merged.select("settlement_id", "settlement_status")))
    assert once == [("S1", "SUCCESS"), ("S2", "FAILED"), ("S3", "SUCCESS")]


def test_trips_without_known_times_are_not_on_time(spark):
    rows_in = [("a", "2024-01-01 10:00:00", "2024-01-01 09:00:00"), ("a", "2024-01-01 10:00:00", None), ("a", None, "2024-01-01 09:00:00")]
    typed = spark.createDataFrame(rows_in, "partner string, promised_ts string, actual_ts string").selectExpr(
        "partner", "timestamp(promised_ts) promised_ts", "timestamp(actual_ts) actual_ts", "timestamp(promised_ts) dispatch_ts",
        "1.0 distance_km", "'Completed' status",
    )
    row = trips.on_time_rank(trips.trip_metrics(typed)).first()
    assert (row.trip_count, row.on_time_count) == (3, 1)
