"""Trip duration forecasts: what a delivery trip really takes, estimated at its dispatch.

Promised times are too optimistic, by an amount that a linear model learns from finished
trips. It sees only what is known at dispatch. Its inputs are hashed into a vector of fixed
length, so new partners need no new model, and training is one distributed pass that adds up
a small matrix, however many trips there are.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions import elapsed_seconds
from fieldbook.plans.trips import COMPLETED, load_trips
from fieldbook.session import cut_lineage, warehouse_root

#: Trips dispatched from this time (UTC) on are forecast; the model learns from earlier ones.
FORECAST_FROM = "2025-07-01 00:00:00"
NUMBERS = ["promised_size", "distance_size", "fare_size"]
CATEGORIES = ["partner", "dispatch_hour", "dispatch_weekday"]
HASHED_FEATURES = 256


def _size(value: Column) -> Column:
    """A number on a logarithmic scale, so that absurd values don't rule the model; what is
    missing, negative or not a number stays out of it."""
    return F.when((value >= 0) & ~F.isnan(value), F.log1p(F.least(value, F.lit(1e6))))


def forecast_features(trips: DataFrame) -> DataFrame:
    """One row per trip with known dispatch and promised times, exact copies counted once.

    ``actual_hours`` is the time from dispatch to arrival of completed trips; it is NULL for
    others, for unknown arrivals and for arrivals before dispatch. ``extra_hours``, which the
    model learns, is how much longer that is than ``promised_hours``.
    """
    known = trips.where(F.col("dispatch_ts").isNotNull() & F.col("promised_ts").isNotNull()).distinct()
    took = elapsed_seconds("actual_ts", "dispatch_ts") / 3600.0
    timed = known.withColumns({
        "promised_hours": elapsed_seconds("promised_ts", "dispatch_ts") / 3600.0,
        "actual_hours": F.when((F.col("status") == COMPLETED) & (took >= 0), took),
    })
    return timed.select(
        "trip_id", "dispatch_ts", "partner", "promised_hours", "actual_hours",
        (F.col("actual_hours") - F.col("promised_hours")).alias("extra_hours"),
        F.hour("dispatch_ts").cast("string").alias("dispatch_hour"),
        F.dayofweek("dispatch_ts").cast("string").alias("dispatch_weekday"),
        _size(F.col("promised_hours")).alias("promised_size"),
        _size(F.col("distance_km").cast("double")).alias("distance_size"),
        _size(F.col("fare_amount").cast("double")).alias("fare_size"),
    )


def train(features: DataFrame, before: str = FORECAST_FROM, reg_param: float = 0.5) -> PipelineModel | None:
    """Fit the model on trips dispatched before ``before``; None if none of them has arrived."""
    finished = features.where((F.col("dispatch_ts") < F.lit(before).cast("timestamp")) & F.col("extra_hours").isNotNull())
    if finished.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=[*NUMBERS, *CATEGORIES], outputCol="features", numFeatures=HASHED_FEATURES, categoricalCols=CATEGORIES
    )
    line = LinearRegression(labelCol="extra_hours", predictionCol="expected_extra", regParam=reg_param, solver="normal")
    return Pipeline(stages=[hasher, line]).fit(finished)


def forecast(features: DataFrame, model: PipelineModel | None, since: str = FORECAST_FROM) -> DataFrame:
    """``predicted_hours`` beside ``actual_hours`` for every trip dispatched from ``since`` on.
    Without a model the forecast is the promised time; it is never negative."""
    later = features.where(F.col("dispatch_ts") >= F.lit(since).cast("timestamp"))
    scored = model.transform(later) if model else later.withColumn("expected_extra", F.lit(0.0))
    hours = F.greatest(F.col("promised_hours") + F.col("expected_extra"), F.lit(0.0))
    return scored.select("trip_id", "actual_hours", hours.alias("predicted_hours"))


# ---------------------------------------------------------------- jobs


def forecast_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn from earlier trips, save the model under ``trip_forecast`` in the warehouse, where
    ``PipelineModel.load`` finds it, and forecast the later trips."""
    features = cut_lineage(forecast_features(load_trips(spark, base_dir)))
    model = train(features)
    if model:
        model.save(f"{warehouse_root(spark).rstrip('/')}/trip_forecast/run-{uuid.uuid4().hex}")
    return forecast(features, model)
