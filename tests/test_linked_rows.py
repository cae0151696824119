"""Jobs that relate rows to one another (runs, overlaps, pairs, chains), on small hand-built
tables and against brute force."""

import collections
import datetime as dt
import gzip
import os
import random

from pyspark.sql import types as T

from fieldbook.plans import batches, kyc, loans, quality, reactors, rides, settlements, tracks, triage, vitals
from fieldbook.sources import read_published, read_table
from fieldbook.sources.schemas import (
    MERCHANTS,
    MUSIC_TRACKS,
    OBSERVATIONS,
    PATIENTS,
    RUNS,
    SETTLEMENTS,
    VACCINE_BATCHES,
)


def rows(df):
    return [tuple(row) for row in df.collect()]


def at(text):
    return dt.datetime.fromisoformat(f"2024-{text}")


def test_alert_episodes(spark):
    # made-up readings for the test: heart rates of 90 are normal, 110 a warning, 140 critical
    readings = [
        ("b", "P1", "2024-01-01 08:00:00", 110), ("c", "P1", "2024-01-01 08:00:00", 140), ("d", "P1", "2024-01-03 00:00:00", 110),
        ("e", "P1", "2024-01-03 01:00:00", 90), ("f", "P1", "2024-01-04 00:00:00", 110), ("f", "P1", "2024-01-04 00:00:00", 110),
        # the same time as b and c, but first by its id
        ("a", "P1", "2024-01-01 08:00:00", 90), ("g", "P2", "2024-01-01 00:00:00", 90), ("h", None, "2024-01-01 00:00:00", 140),
        ("i", "P3", "invalid", 140), ("j", "P4", "2024-01-02 00:00:00", 140), ("k", "P4", "2024-01-01 00:00:00", 90),
    ]
    table = spark.createDataFrame([(i, patient, time, "120", str(rate), "OK") for i, patient, time, rate in readings], OBSERVATIONS)
    found = vitals.alert_episodes(vitals.classify(vitals.type_observations(table)))
    assert sorted(rows(found)) == [
        ("P1", 1, at("01-01T08:00"), at("01-03T00:00"), 3, "Critical", True),
        ("P1", 2, at("01-04T00:00"), at("01-04T00:00"), 1, "Warning", False),
        ("P4", 1, at("01-02T00:00"), at("01-02T00:00"), 1, "Critical", False),
    ]


def test_reactor_occupancy(spark):
    # made-up runs for the test: overlapping, touching, over two month ends, copied, without length
    times = [
        ("A", "01-01 00:00:00", "01-01 04:00:00"), ("A", "01-01 02:00:00", "01-01 06:00:00"), ("A", "01-01 06:00:00", "01-01 07:00:00"),
        ("B", "01-31 23:00:00", "03-01 02:00:00"), ("B", "01-31 23:00:00", "03-01 02:00:00"), ("B", "02-10 00:00:00", "02-10 00:00:00"),
        ("C", "01-31 22:00:00", "02-01 00:00:00"), (None, "01-01 00:00:00", "01-02 00:00:00"), ("D", "01-02 00:00:00", "01-01 00:00:00"),
    ]
    table = [(f"{reactor}{start}", reactor, "x", f"2024-{start}", f"2024-{end}", 1.0, 1.0, "FAILED") for reactor, start, end in times]
    found = rows(reactors.occupancy(reactors.type_runs(spark.createDataFrame(table, RUNS))))
    first = {month: dt.date(2024, month, 1) for month in (1, 2, 3)}
    assert sorted(found) == [
        ("A", first[1], 9.0, 7.0, 2), ("B", first[1], 1.0, 1.0, 1), ("B", first[2], 29 * 24.0, 29 * 24.0, 1),
        ("B", first[3], 2.0, 2.0, 1), ("C", first[1], 2.0, 2.0, 1),
    ]


def test_overtaken_cases_equal_brute_force(spark):
    # made-up cases for the test, many with equal times, one wait far longer than all others
    rng, start = random.Random(2), dt.datetime(2024, 5, 1)
    cases = []
    for i in range(250):
        came = rng.randint(0, 400)
        cases.append((f"C{i}", rng.choice("AAB"), came, came + rng.randint(-2, 60), rng.choice(["Critical", "High", "Low", "low"])))
    cases.append(("long", "A", 3, 90_000, "Critical"))
    want, urgency = collections.Counter(), ["Critical", "High", "Low"]
    valid = [case for case in cases if case[3] >= case[2] and case[4] in urgency]
    for case in valid:
        for other in valid:
            less = urgency.index(other[4]) > urgency.index(case[4])
            want[case[0]] += case[1] == other[1] and less and other[2] > case[2] and other[3] < case[3]
    text = [
        (i, ward, *(str(start + dt.timedelta(seconds=s)) for s in (came, seen)), priority, "CLOSED")
        for i, ward, came, seen, priority in cases
    ]
    text += [text[0], ("left", "A", str(start), "left", "Critical", "CLOSED"), ("no ward", None, str(start), str(start), "High", "ACTIVE")]
    table = spark.createDataFrame(text, triage.CASE_SCHEMA)
    found = triage.overtaken_cases(table).collect()
    assert {row.case_id: row.overtaken_by for row in found} == {case: count for case, count in want.items() if count}
    assert all(row.priority != "Low" for row in found) and len(found) > 50
    assert triage.overtaken_cases(table.limit(0)).count() == 0


def test_pairs_of_an_avid_member_are_dealt_out(spark):
    # made-up loans for the test: member 0 borrowed every book, and some twice
    rng = random.Random(3)
    borrowed = {(book, 0) for book in range(40)} | {(rng.randrange(40), rng.randrange(1, 15)) for _ in range(120)}
    table = spark.createDataFrame([*borrowed, *list(borrowed)[:20], (1, None)], "book_id long, member_id long")
    readers = collections.defaultdict(set)
    for book, member in borrowed:
        readers[book].add(member)
    want = []
    for book, own in readers.items():
        others = [(-len(own & theirs) / len(own | theirs), -len(own & theirs), other) for other, theirs in readers.items() if other != book]
        kept = sorted(entry for entry in others if entry[1] <= -2)[:5]
        want += [(book, place + 1, other, -shared, -share) for place, (share, shared, other) in enumerate(kept)]
    for part_books in (500, 3):
        assert sorted(rows(loans.also_borrowed(table, part_books=part_books))) == sorted(want)


def test_statements_fill_months_and_add_up(spark):
    # made-up settlements for the test
    data = [
        ("1", "M", "2023-11-30 23:59:59", 10.1, 0.2, "SUCCESS"), ("2", "M", "2024-02-01 00:00:00", -3.35, 0.05, "SUCCESS"),
        ("3", "M", "2024-02-02 00:00:00", 0.3, 0.1, "SUCCESS"), ("4", "M", "2024-05-01 00:00:00", 9.0, 0.0, "FAILED"),
        ("5", "M", "2024-05-01 00:00:00", 9.0, None, "SUCCESS"), ("6", "N", "2024-03-05 00:00:00", 1.0, 0.0, "SUCCESS"),
    ]
    found = settlements.merchant_statements(settlements.type_settlements(spark.createDataFrame(data, SETTLEMENTS)))
    assert sorted(rows(found)) == [
        ("M", dt.date(2023, 11, 1), 0.0, 1, 0, 9.9, 9.9), ("M", dt.date(2023, 12, 1), 9.9, 0, 0, 0.0, 9.9),
        ("M", dt.date(2024, 1, 1), 9.9, 0, 0, 0.0, 9.9), ("M", dt.date(2024, 2, 1), 9.9, 2, 1, -3.2, 6.7),
        ("N", dt.date(2024, 3, 1), 0.0, 1, 0, 1.0, 1.0),
    ]


def test_csv_files_are_read_by_their_own_headers(spark, scratch_dir):
    # made-up people for the test
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("city", T.StringType())])
    files = {"a.csv": "id,name,city\n1,Ann,Oslo\n", "b.csv": "id,city,name\n2,Rome,Bob\n", "c.csv": "city,id,age\nBonn,3,40\n", "d.csv": ""}
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write(text)
    with gzip.open(os.path.join(scratch_dir, "e.csv.gz"), "wt") as file:
        file.write("name,id\nEve,5\n")
    found = rows(read_table(spark, scratch_dir, schema, "csv"))
    assert sorted(found) == [(1, "Ann", "Oslo"), (2, "Bob", "Rome"), (3, None, "Bonn"), (5, "Eve", None)]


def test_deliveries_are_imported_by_header(spark, scratch_dir):
    # made-up settlements for the test
    files = {
        "a.csv": 'settlement_id,merchant_id,settlement_ts,gross_amount,fee_amount,settlement_status,channel\nS1," M1 ",2024-01-01T00:00:00,1.5,,SUCCESS,card\n'
                 'S2,M2,bad,n/a,0.1,SUCCESS,card\nS3,"M,""3""",,NaN,1e1,SUCCESS,\n',
        "b.csv": "settlement_status,gross_amount,settlement_id\nFAILED,-Infinity,S4\nFAILED,,S5\nFAILED,12d,S6\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write(text)
    found = settlements.import_deliveries(spark, scratch_dir, quarantine="quarantine_of_test")
    assert found.columns == [*SETTLEMENTS.fieldNames(), "channel"]
    assert sorted(map(str, rows(found))) == sorted(map(str, [
        ("S1", " M1 ", dt.datetime(2024, 1, 1), 1.5, None, "SUCCESS", "card"),
        ("S3", 'M,"3"', None, float("nan"), 10.0, "SUCCESS", None), ("S4", None, None, float("-inf"), None, "FAILED", None),
    ]))
    aside = read_published(spark, "quarantine_of_test").select("settlement_id", "gross_amount", "settlement_ts")
    assert sorted(rows(aside)) == [("S2", "n/a", "bad"), ("S5", None, None), ("S6", "12d", None)]


def test_merchants_are_linked_over_chains(spark):
    # made-up profiles for the test
    data = [
        ("M1", "Ant", "A@x.io ", "Oslo"), ("M2", "Bee", "a@x.io", "Rome"), ("M3", "BEE", None, " rome"), ("M4", "Bee", None, "Oslo"),
        ("M5", None, "none", None), ("M6", None, "none", None), ("M7", "", "", ""), ("M8", "", "", ""), ("M4", "Bee", "own@x.io", "Oslo"),
    ]
    table = spark.createDataFrame([(i, name, email, city, 1, "REVIEW", None) for i, name, email, city in data], MERCHANTS)
    found = {row.merchant_id: (row.group_id, row.group_size, row.emails, row.premises) for row in kyc.linked_merchants(table).collect()}
    assert found == {
        "M1": ("M1", 3, ["a@x.io"], []), "M2": ("M1", 3, ["a@x.io"], ["bee\trome"]), "M3": ("M1", 3, [], ["bee\trome"]),
    }


def test_potency_outlook(spark):
    # made-up batches for the test: one product loses 0.1 a day, the batches of the other are equally old
    data = [
        ("a", "X", "2025-12-22", "2026-01-11", 99.0, "RELEASED"), ("b", "X", "2025-12-12", "2026-02-01", 98.0, "HOLD"),
        ("c", "X", "2025-12-02", "2026-01-01", 97.0, "RELEASED"), ("d", "Y", "2025-12-02", "2026-01-02", 90.0, "RELEASED"),
        ("e", "Y", "2025-12-02", "2026-01-01", 80.0, "RELEASED"), ("f", "X", "tbd", "2026-03-01", 1.0, "RELEASED"),
    ]
    table = batches.type_batches(spark.createDataFrame([*data, data[0]], VACCINE_BATCHES))
    found = {row.batch_id: row for row in batches.potency_outlook(table).collect()}
    assert set(found) == {"a", "d"} and found["a"].days_left == 10
    assert abs(found["a"].daily_loss - 0.1) < 1e-9 and abs(found["a"].expected_potency - 98.0) < 1e-9
    assert (found["d"].daily_loss, found["d"].expected_potency) == (None, None)


def test_artists_with_several_spellings(spark):
    # made-up tracks for the test
    data = [
        ("1", "The  Ants", 5), ("2", "the ants\t", 5), ("3", "THE ANTS", None), ("4", "Bees", 10), ("5", " ", 99), ("6", None, 99), ("7", "Bées", 1),
    ]
    table = spark.createDataFrame([(i, name, None, None, "Published", n) for i, name, n in [*data, data[0]]], MUSIC_TRACKS)
    assert sorted(rows(tracks.artist_leaderboard(table))) == [("Bees", 1, 1, 10, 1), ("Bées", 1, 1, 1, 3), ("The  Ants", 3, 3, 10, 1)]


def test_quality_of_odd_and_empty_tables(spark):
    # made-up readings for the test
    data = [("a", "P1", "", None, None, "OK"), ("a", "P9", None, None, None, "OK"), ("b", None, "2024-01-01 00:00:00", None, None, "OK")]
    observations, patients = spark.createDataFrame(data, OBSERVATIONS), spark.createDataFrame([("P1", "x"), ("P1", "y"), (None, "z")], PATIENTS)
    for table, want in ((observations, (3, 1, 1, 1, 1)), (observations.limit(0), (0, 0, 0, 0, 0))):
        found = quality.check_table(table, patients, "observation_id", "patient_id", "reading_ts", vitals.type_observations)
        names = ("repeated_id", "missing_reference", "unknown_reference", "unreadable_time")
        assert sorted(rows(found)) == sorted((name, want[0], count) for name, count in zip(names, want[1:]))


def test_pools_on_a_busy_route_equal_a_plain_loop(spark):
    # made-up rides for the test: one route without any pause of ten minutes, one with many
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    data = [(i, "A", "B", rng.randrange(40_000)) for i in range(400)] + [(i, "A", "C", rng.randrange(400_000)) for i in range(400, 600)]
    data += [(700, "A", "B", 0), (701, "A", "B", 600), (702, "A", "B", 600), data[3]]
    want, opened = {}, {}
    for ride, source, destination, second in sorted(set(data), key=lambda ride: (ride[3], ride[0])):
        pool = opened.get(destination)
        if pool is None or second > pool[1] + 600:
            pool = opened[destination] = (ride, second)
        want[ride] = pool[0]
    sizes = collections.Counter(want.values())
    table = spark.createDataFrame(
        [(ride, source, destination, start + dt.timedelta(seconds=second)) for ride, source, destination, second in data]
        + [(900, "A", None, start)], "ride_id long, source string, destination string, requested_at timestamp",
    )
    assert sorted(rows(rides.pooled_rides(table))) == sorted((ride, pool, sizes[pool]) for ride, pool in want.items())
