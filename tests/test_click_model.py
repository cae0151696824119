"""The click model on made-up impressions whose clicks follow watch percentage: it must find
the signal on held-out rows, and the split keeps copies of an impression together."""

import os
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.plans import click_model

SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("impression_id", T.StringType()), ("campaign_id", T.StringType()), ("channel", T.StringType()),
    ("watched_seconds", T.DoubleType()), ("ad_length_seconds", T.DoubleType()), ("spend_amount", T.DoubleType()),
    ("watch_pct", T.DoubleType()), ("clicked", T.StringType()), ("delivery_status", T.StringType()),
]])


def made_up_impressions(n=3000, seed=1):
    # made-up impressions for the test: clicks are likely when most of the ad was watched
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        length = rng.choice([15.0, 30.0, None, 0.0])
        watched = rng.uniform(0, 40) if rng.random() > 0.05 else None
        pct = 0.0 if not length else (None if watched is None else watched / length * 100)
        p = 0.85 if (pct or 0) >= 80 else 0.05
        clicked = rng.choice(["Y", "y", "1"]) if rng.random() < p else rng.choice(["N", None])
        status = "DELIVERED" if rng.random() > 0.1 else "FAILED"
        channel = ["web", "tv"][i % 2]
        rows.append((f"I{i}", f"C{i % 7}", channel, watched, length, rng.uniform(0, 2), pct, clicked, status))
    return rows


def test_model_finds_signal_on_held_out_rows(spark):
    rows = made_up_impressions()
    df = spark.createDataFrame(rows + rows[:300], SCHEMA)  # the last 300 rows repeat
    features = click_model.click_features(df)
    sides = features.groupBy("impression_id").agg(F.count_distinct("holdout").alias("sides"))
    assert sides.filter("sides > 1").count() == 0
    model = click_model.train(features)
    metrics = click_model.evaluate(model, features).first()
    delivered = df.filter(F.col("delivery_status") == "DELIVERED").count()
    assert metrics["train_rows"] + metrics["test_rows"] == delivered
    assert metrics["test_auc"] > 0.8
    scored = click_model.click_probabilities(model, features)
    assert scored.count() == metrics["test_rows"]
    assert scored.filter((F.col("click_probability") < 0) | (F.col("click_probability") > 1)).count() == 0


def test_job_saves_a_model_that_scores_as_published(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    quality = click_model.train_and_evaluate(spark, base).first()
    published = spark.table("click_probabilities")
    assert published.count() == quality["test_rows"]
    features = click_model.click_features(
        click_model.engagement(click_model.load_impressions(spark, base), click_model.load_campaigns(spark, base))
    )
    again = click_model.click_probabilities(PipelineModel.load(quality["model_path"]), features)

    def chances(rows):
        return sorted((r["impression_id"], round(r["click_probability"], 9)) for r in rows.collect())

    assert chances(again) == chances(published)
