"""Reports on small tables whose results are worked out by hand.

All rows are made up for the tests. They hold what real tables hold too: repeated rows,
unknown and missing keys, keys that are listed twice, ties, and values that differ in case.
"""

import datetime as dt

import pytest

from fieldbook.plans import ads, reactors, rides, trips, vitals
from fieldbook.sources.schemas import RAW_SCHEMAS


def table(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def picked(df, *columns):
    """The rows of ``df``, in some fixed order."""
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=str)


def ordered(*rows):
    return sorted(rows, key=str)


# ---------------------------------------------------------------- bioreactors


@pytest.fixture(scope="module")
def runs(spark):
    day = "2024-03-01"
    return reactors.type_runs(table(spark, "runs", [
        ("r1", "A", "FED", f"{day} 08:00:00", f"{day} 09:30:00", 200.0, 150.0, "COMPLETED"),
        ("r1", "A", "FED", f"{day} 08:00:00", f"{day} 09:30:00", 200.0, 150.0, "COMPLETED"),
        ("r2", "B", "FED", f"{day} 08:00:00", f"{day} 07:00:00", 100.0, 90.0, "COMPLETED"),
        ("r3", "A", "FED", f"{day} 08:00:00", "running", 400.0, 100.0, "COMPLETED"),
        ("r4", "B", None, f"{day} 08:00:00", f"{day} 08:00:30", 0.0, 5.0, "COMPLETED"),
        ("r5", None, None, f"{day} 08:00:00", f"{day} 08:01:00", 10.0, 5.0, "COMPLETED"),
        ("r6", "a", "FED", f"{day} 08:00:00", f"{day} 08:01:00", 10.0, 9.9, "Completed"),
        ("r7", "C", "FED", f"{day} 08:00:00", f"{day} 08:01:00", None, 9.9, "COMPLETED"),
    ]))


def test_run_duration_and_yield(runs):
    got = picked(reactors.run_metrics(runs).distinct(), "run_id", "duration_minutes", "yield_pct")
    assert got == ordered(
        ("r1", 90.0, 75.0), ("r2", 0.0, 90.0), ("r3", None, 25.0), ("r4", 0.5, None), ("r5", 1.0, 50.0),
        ("r6", 1.0, pytest.approx(99.0)), ("r7", 1.0, None),
    )


def test_join_reactor_metadata(spark, runs):
    metadata = spark.createDataFrame(
        [("A", "Tank", None), ("B", None, "North"), ("B", "Vat", "South"), ("Z", "Idle", "North")],
        "reactor_id string, reactor_name string, facility string",
    )
    got = picked(reactors.run_report(runs, metadata), "run_id", "reactor_name", "facility", "reactor_label")
    tank = ("Tank", "Unknown", "Tank - Unknown")
    assert got == ordered(
        ("r1", *tank), ("r1", *tank), ("r3", *tank),
        ("r2", None, "North", "North"), ("r2", "Vat", "South", "Vat - South"),
        ("r4", None, "North", "North"), ("r4", "Vat", "South", "Vat - South"),
    )


def test_yield_rank_has_no_gaps(runs):
    got = picked(reactors.yield_rank(reactors.run_metrics(runs)), "run_id", "process_type", "yield_rank")
    assert got == ordered(("r2", "FED", 1), ("r1", "FED", 2), ("r1", "FED", 2), ("r3", "FED", 3), ("r5", None, 1))


# ---------------------------------------------------------------- ad campaigns


@pytest.fixture(scope="module")
def impressions(spark):
    def seen(number, campaign, watched, length, spend, clicked="N", status="DELIVERED"):
        return {
            "impression_id": f"i{number}", "campaign_id": campaign, "impression_ts": dt.datetime(2024, 3, 1, 12),
            "watched_seconds": watched, "ad_length_seconds": length, "spend_amount": spend,
            "clicked": clicked, "delivery_status": status,
        }

    rows = [
        seen(1, "c1", 24.0, 30.0, 0.5, "Y"), seen(1, "c1", 24.0, 30.0, 0.5, "Y"), seen(2, "c1", 12.0, 30.0, None, "y"),
        seen(3, "c1", 11.9, 30.0, 8.0, "Y", "delivered"), seen(4, "c2", 45.0, 30.0, None, "1"),
        seen(5, "c2", None, 30.0, None, None), seen(6, "c3", 9.0, 0.0, 2.0), seen(7, "c4", 9.0, None, 1.0),
        seen(8, None, 9.0, 30.0, 70.0), seen(9, "C1", 9.0, 30.0, 70.0), seen(10, "c5", 9.0, 30.0, 5.0, status="FAILED"),
    ]
    names = RAW_SCHEMAS["impressions"].fieldNames()
    return table(spark, "impressions", [tuple(row[name] for name in names) for row in rows])


@pytest.fixture(scope="module")
def campaigns(spark):
    rows = [("c1", "Spring", "tv"), ("c2", None, "web"), ("c3", "Sun", "web"), ("c4", "Rain", "tv"), ("c5", "Snow", "tv")]
    listed = spark.createDataFrame(rows, "campaign_id string, campaign_name string, channel string")
    for name in RAW_SCHEMAS["campaigns"].fieldNames():
        if name not in listed.columns:
            listed = listed.selectExpr("*", f"NULL AS `{name}`")
    return listed


def test_watch_share_and_engagement_band(impressions, campaigns):
    got = picked(ads.engagement(impressions, campaigns), "impression_id", "channel", "watch_pct", "engagement_band")
    assert got == [(i, c, None if pct is None else pytest.approx(pct), band) for i, c, pct, band in ordered(
        ("i1", "tv", 80.0, "High"), ("i1", "tv", 80.0, "High"), ("i2", "tv", 40.0, "Medium"),
        ("i3", "tv", 39.666666666666664, "Low"), ("i4", "web", 150.0, "High"), ("i5", "web", None, "Low"),
        ("i6", "web", 0.0, "Low"), ("i7", "tv", 0.0, "Low"), ("i10", "tv", 30.0, "Low"),
    )]


def test_campaign_performance_summary(impressions, campaigns):
    summary = ads.campaign_performance(impressions, campaigns)
    columns = ("campaign_id", "campaign_name", "impression_count", "total_spend", "click_count")
    assert picked(summary, *columns) == ordered(
        ("c1", "Spring", 3, 1.0, 2), ("c2", None, 2, None, 0), ("c3", "Sun", 1, 2.0, 0), ("c4", "Rain", 1, 1.0, 0),
    )
    assert [row.campaign_id for row in ads.top_campaigns(summary, 3).collect()] == ["c3", "c1", "c4"]
    assert [row.campaign_id for row in ads.top_campaigns(summary, 9).collect()] == ["c3", "c1", "c4", "c2"]
    assert ads.top_campaigns(summary, 0).count() == 0


# ---------------------------------------------------------------- delivery trips


@pytest.fixture(scope="module")
def measured(spark):
    def trip(number, partner, promised, actual, km, fare, status="Completed", reason=None):
        return (number, partner, "2024-03-01 08:00:00", promised, actual, km, fare, status, reason)

    at = "2024-03-01 {}:00".format
    return trips.trip_metrics(trips.type_trips(table(spark, "trips", [
        trip("t1", "Ant", at("09:00"), at("10:30"), 50.0, 10.0, reason="rain"),
        trip("t1", "Ant", at("09:00"), at("10:30"), 50.0, 10.0, reason="rain"),
        trip("t2", "Ant", at("09:00"), at("10:00"), 20.0, None, reason="Rain"),
        trip("t3", "ant", at("09:00"), at("08:30"), None, None, reason="queue"),
        trip("t4", None, at("09:00"), None, 30.0, 4.0, reason="queue"),
        trip("t5", "Ant", at("09:00"), at("12:00"), 20.0, 99.0, "completed", "fog"),
        trip("t6", "Ant", at("09:00"), at("12:00"), 19.9, 99.0, "Cancelled", "flood"),
        trip("t7", "Ant", at("06:00"), at("07:59"), None, 6.0),
    ])))


def test_trip_delay_duration_and_speed(measured):
    got = picked(measured.distinct(), "trip_id", "delay_hours", "trip_hours", "avg_speed_kmph")
    assert got == [(t, *map(lambda v: v if v is None else pytest.approx(v), numbers)) for t, *numbers in ordered(
        ("t1", 1.5, 2.5, 20.0), ("t2", 1.0, 2.0, 10.0), ("t3", 0.0, 0.5, None), ("t4", 0.0, 0.0, 0.0),
        ("t5", 3.0, 4.0, 5.0), ("t6", 3.0, 4.0, 4.975), ("t7", 119 / 60, 0.0, 0.0),
    )]


def test_significant_delays_need_more_than_an_hour_and_twenty_km(measured):
    assert picked(trips.significant_delays(measured), "trip_id") == [("t1",), ("t1",), ("t5",)]


def test_partner_delay_summary(measured):
    got = picked(trips.partner_summary(measured), "partner", "total_delay_hours", "avg_fare", "trip_count")
    assert got == [
        ("Ant", pytest.approx(1.5 + 1.5 + 1.0 + 119 / 60), pytest.approx(26 / 3), 4), ("ant", 0.0, None, 1), (None, 0.0, 4.0, 1),
    ]


def test_worst_delay_reason_takes_the_first_of_equals(measured):
    assert tuple(trips.worst_delay_reason(measured).first()) == ("flood", 3.0)
    assert tuple(trips.worst_delay_reason(measured.where("status = 'Completed'")).first()) == ("rain", 1.5)
    assert tuple(trips.worst_delay_reason(measured.where("trip_id = 't7'")).first()) == ("", 0.0)


# ---------------------------------------------------------------- rides and care teams


def test_longest_rides_and_top_earners(spark):
    def ride(number, driver, distance, earnings):
        return {
            "ride_id": number, "driver_id": driver, "distance": distance, "earnings": earnings, "customer_id": 1,
            "requested_at": dt.datetime(2024, 3, 1), "source": f"from {number}", "destination": None,
        }

    rows = [ride(4, 1, 9.0, 5.0), ride(2, 2, 9.0, None), ride(7, 3, 30.0, 2.5), ride(7, 3, 30.0, 2.5), ride(1, 4, None, 1.0)]
    taken = table(spark, "rides", [tuple(row[name] for name in RAW_SCHEMAS["rides"].fieldNames()) for row in rows])
    longest = [tuple(row) for row in rides.longest_rides(taken, 4).collect()]
    assert longest == [(7, "from 7", None, 30.0), (7, "from 7", None, 30.0), (2, "from 2", None, 9.0), (4, "from 4", None, 9.0)]
    assert len(rides.longest_rides(taken).collect()) == 3
    assert [tuple(row) for row in rides.top_earners(taken, 9).collect()] == [(1, 5.0), (3, 5.0), (4, 1.0), (2, None)]


def test_care_team_alerts(spark):
    readings = spark.createDataFrame(
        [("p1", 100, "Critical"), ("p1", 100, "Critical"), ("p1", 130, "Warning"), ("p1", 10, "Normal"),
         ("p2", None, "Warning"), ("p3", 90, "Normal"), ("p4", 80, "Critical"), (None, 70, "Critical"), ("P1", 70, "Critical")],
        "patient_id string, heart_rate int, alert_level string",
    )
    patients = spark.createDataFrame(
        [("p1", "Red"), ("p1", "Blue"), ("p2", "Green"), ("p3", "White"), ("p4", None), ("p5", "Red"), (None, "Red")],
        "patient_id string, care_team string",
    )
    assert picked(vitals.team_alerts(readings, patients), "care_team", "alert_count", "avg_heart_rate") == ordered(
        ("Red", 3, 110.0), ("Blue", 3, 110.0), ("Green", 1, None), (None, 1, 80.0),
    )
