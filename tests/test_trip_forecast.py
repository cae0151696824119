"""Trip forecasts: better than the promise on held-out trips, and blind to a trip's own outcome."""

import math

import pytest
from pyspark.sql import functions as F

from fieldbook.plans import trip_forecast, trips
from fieldbook.sources.schemas import RAW_SCHEMAS
from tests.support import scale_dir


def typed(spark, rows):
    return trips.type_trips(spark.createDataFrame(rows, RAW_SCHEMAS["trips"]))


def trip(number, dispatch, promised, actual, status="Completed", partner="Ant", km=5.0, fare=9.0):
    return (f"T{number}", partner, dispatch, promised, actual, km, fare, status, None)


def test_forecast_beats_the_promise_on_later_trips(spark):
    features = trip_forecast.forecast_features(trips.load_trips(spark, scale_dir("sf0.1")))
    promised = features.select("trip_id", "promised_hours")
    result = trip_forecast.forecast(features, trip_forecast.train(features)).join(promised, "trip_id")
    error = [F.sqrt(F.avg((F.col("actual_hours") - F.col(c)) ** 2)) for c in ("predicted_hours", "promised_hours")]
    ours, theirs, unknown, lowest = result.agg(*error, F.count_if(F.isnull("predicted_hours")), F.min("predicted_hours")).first()
    assert ours <= 0.96 * theirs
    assert unknown == 0 and lowest >= 0


# made-up trips for the tests; all of the finished ones take an hour longer than promised
PAST = [trip(i, f"2025-03-{i + 1:02} 08:00:00", f"2025-03-{i + 1:02} 10:00:00", f"2025-03-{i + 1:02} 11:00:00") for i in range(20)]


def test_odd_trips_are_forecast_too(spark):
    later = [
        trip("late", "2025-07-01 00:00:00", "2025-07-01 02:00:00", "2025-07-01 06:00:00"),
        trip("late", "2025-07-01 00:00:00", "2025-07-01 02:00:00", "2025-07-01 06:00:00"),
        trip("lost", "2025-08-01 00:00:00", "2025-08-01 02:00:00", None, "Cancelled", None, None, math.nan),
        trip("back", "2025-08-01 00:00:00", "2025-07-25 00:00:00", "2025-07-31 00:00:00", km=-3.0, fare=math.inf),
        trip("untold", "2025-08-01 00:00:00", "soon", "2025-08-01 03:00:00"),
        trip("before", "2025-06-30 23:59:59", "2025-07-01 02:00:00", None),
    ]
    features = trip_forecast.forecast_features(typed(spark, PAST + later))
    rows = trip_forecast.forecast(features, trip_forecast.train(features)).collect()
    got = {row.trip_id: (row.actual_hours, row.predicted_hours) for row in rows}
    assert len(rows) == 3 and set(got) == {"Tlate", "Tlost", "Tback"}
    assert got["Tlate"] == (6.0, pytest.approx(3.0, abs=0.01))
    assert got["Tlost"] == (None, pytest.approx(3.0, abs=0.01))
    assert got["Tback"] == (None, 0.0)


def test_outcome_of_a_trip_does_not_change_its_forecast(spark):
    def predicted(actual, status):
        later = trip("x", "2025-09-01 00:00:00", "2025-09-01 02:30:00", actual, status)
        features = trip_forecast.forecast_features(typed(spark, [*PAST, later]))
        return trip_forecast.forecast(features, trip_forecast.train(features)).first().predicted_hours

    assert predicted("2025-09-04 00:00:00", "Completed") == predicted(None, "Cancelled")


def test_without_finished_trips_the_promise_is_the_forecast(spark):
    features = trip_forecast.forecast_features(typed(spark, [trip("x", "2025-09-01 00:00:00", "2025-09-01 02:30:00", None)]))
    assert trip_forecast.train(features) is None
    assert trip_forecast.forecast(features, None).first().predicted_hours == 2.5
    assert trip_forecast.forecast(features.limit(0), None).count() == 0
