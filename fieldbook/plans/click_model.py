"""Click prediction for delivered impressions: a logistic-regression pipeline trained on
watch behaviour, ad length, spend, campaign and channel, scored on held-out impressions.

Training runs on Spark ML: feature assembly is a per-row map, and each optimizer step is
one distributed pass that aggregates gradients tree-wise, so the work spreads over the
cluster like any other aggregation.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from fieldbook.plans.ads import DELIVERED, engagement, load_campaigns, load_impressions
from fieldbook.session import cut_lineage, warehouse_root
from fieldbook.sources import write_table

NUMERIC = ["watch_pct", "watched_seconds", "ad_length_seconds", "spend_amount"]
CATEGORICAL = ["campaign_id", "channel"]
CLICK_VALUES = ("Y", "1")
HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def click_features(engaged: DataFrame) -> DataFrame:
    """Delivered impressions with a 0/1 ``label`` and model inputs.

    A click is 'Y', 'y' or '1' after trimming; anything else, NULL included, is no click.
    Missing numbers become 0.0 with an indicator column, so no row is dropped. ``holdout``
    comes from a hash of impression_id, so repeated copies of an impression always fall on
    the same side of the split.
    """
    delivered = engaged.filter(F.col("delivery_status") == DELIVERED)
    clicked = F.upper(F.trim("clicked")).isin(*CLICK_VALUES)
    cols = {
        "label": F.when(clicked, 1.0).otherwise(0.0),
        "holdout": F.pmod(F.xxhash64("impression_id"), F.lit(HOLDOUT_BUCKETS)) == 0,
    }
    for c in NUMERIC:
        value = F.col(c).cast("double")
        bad = value.isNull() | F.isnan(value)
        cols[f"{c}_missing"] = bad.cast("double")
        cols[f"{c}_value"] = F.when(bad, 0.0).otherwise(value)
    return delivered.select("impression_id", *CATEGORICAL, *(column.alias(name) for name, column in cols.items()))


def click_pipeline(reg_param: float = 0.01, max_iter: int = 20) -> Pipeline:
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    inputs = [f"{c}_value" for c in NUMERIC] + [f"{c}_missing" for c in NUMERIC] + [f"{c}_vec" for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def train(features: DataFrame, reg_param: float = 0.01, max_iter: int = 20) -> PipelineModel:
    """Fit the pipeline on the training side of the split.

    The training rows are persisted (memory, spilling to disk) for the optimizer's passes
    and released once the model is fitted.
    """
    training = features.filter(~F.col("holdout")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return click_pipeline(reg_param, max_iter).fit(training)
    finally:
        training.unpersist()


def evaluate(model: PipelineModel, features: DataFrame) -> DataFrame:
    """One row of held-out quality: rows on each side, click rates and area under ROC."""
    scored = model.transform(features.filter(F.col("holdout")))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    counts = features.agg(
        F.count_if(~F.col("holdout")).alias("train_rows"),
        F.count_if(F.col("holdout")).alias("test_rows"),
        F.avg(F.when(~F.col("holdout"), F.col("label"))).alias("train_click_rate"),
        F.avg(F.when(F.col("holdout"), F.col("label"))).alias("test_click_rate"),
    )
    return counts.withColumn("test_auc", F.lit(float(auc)))


def click_probabilities(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Held-out impressions with their label and predicted click probability."""
    scored = model.transform(features.filter(F.col("holdout")))
    return scored.select(
        "impression_id", "campaign_id", "label",
        vector_to_array("probability")[1].alias("click_probability"),
    )


def train_and_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save a model, publish the held-out impressions with their click probabilities as
    ``click_probabilities``, and return the held-out quality with the model's path.

    ``PipelineModel.load`` reads the model back.
    """
    engaged = engagement(load_impressions(spark, base_dir), load_campaigns(spark, base_dir))
    features = cut_lineage(click_features(engaged))
    model = train(features)
    path = f"{warehouse_root(spark).rstrip('/')}/click_model/run-{uuid.uuid4().hex}"
    model.save(path)
    write_table(click_probabilities(model, features), "click_probabilities")
    return evaluate(model, features).withColumn("model_path", F.lit(path))
