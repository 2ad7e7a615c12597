"""Learn from ledger history which runs fail or never finish, and score runs as they start.

Features are those known when a run starts: its task group, source type and
destination schema, hour and weekday of the start, whether it is a full load,
and the history of its task (runs, failures and logged messages before this
start). The label is "did not end successfully". A logistic regression from
Spark ML is trained on the earlier runs and scores every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.time import ts

from loadwright.operators.ledger import EPOCH
from loadwright.session import shared_dir

CATEGORIES = ["task_group", "source_type", "destination_schema_name"]
NUMERIC = ["start_hour", "start_weekday", "is_full_load", "prior_runs", "prior_failure_rate", "prior_messages"]


def task_identity(name):
    """Task names vary in case and surrounding spaces; history is kept per normalised name."""
    return F.lower(F.trim(name))


def run_features(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per run with start-time features and the label ``failed`` (1.0 unless it ended successfully).

    Task history comes from one time-ordered pass per task over its runs and
    messages together (a union, then running sums over a window), so each run
    sees only what happened before it started.
    """
    runs = ledger.select(
        "task_key", "task_name", "execution_start_date", *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CATEGORIES],
        F.hour("execution_start_date").cast("double").alias("start_hour"),
        F.dayofweek("execution_start_date").cast("double").alias("start_weekday"),
        (F.col("cdc_min_date") == ts(EPOCH)).cast("double").alias("is_full_load"),
        F.when(F.col("successful_processing_ind") == F.lit(True), F.lit(0.0)).otherwise(F.lit(1.0)).alias("failed"),
    )
    events = runs.select(
        task_identity(F.col("task_name")).alias("__task"), F.col("execution_start_date").alias("__t"), F.lit(1).alias("__kind"),
        "task_key", F.lit(1).alias("__run"), F.col("failed").alias("__fail"), F.lit(0).alias("__msg"),
    ).unionByName(
        messages.select(
            task_identity(F.col("task_name")).alias("__task"), F.col("message_date").alias("__t"), F.lit(0).alias("__kind"),
            F.lit(None).cast("bigint").alias("task_key"), F.lit(0).alias("__run"), F.lit(0.0).alias("__fail"), F.lit(1).alias("__msg"),
        )
    )
    before = Window.partitionBy("__task").orderBy("__t", "__kind", "task_key").rowsBetween(Window.unboundedPreceding, -1)
    hist = events.select(
        "task_key", "__kind",
        F.coalesce(F.sum("__run").over(before), F.lit(0)).cast("double").alias("prior_runs"),
        F.coalesce(F.sum("__fail").over(before), F.lit(0.0)).alias("__prior_fail"),
        F.coalesce(F.sum("__msg").over(before), F.lit(0)).cast("double").alias("prior_messages"),
    ).filter(F.col("__kind") == 1)
    hist = hist.withColumn(
        "prior_failure_rate", F.when(F.col("prior_runs") > 0, F.col("__prior_fail") / F.col("prior_runs")).otherwise(F.lit(0.0))
    ).drop("__kind", "__prior_fail")
    return runs.join(hist, "task_key")


def failure_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORIES]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="failed", maxIter=50, regParam=0.01)
    return Pipeline(stages=idx + [enc, vec, lr])


def predict_task_failure(ledger: DataFrame, messages: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Train on the earliest ``train_fraction`` of runs by start time and score every run.

    Returns task_key, task_name, execution_start_date, failure_probability,
    predicted_failure (probability at least 0.5), failed (the outcome) and
    in_training, so held-out quality can be read off the later runs.
    """
    shared_dir(ledger.sparkSession)
    feats = run_features(ledger, messages).checkpoint()
    micros = F.timestamp_diff("MICROSECOND", ts(EPOCH), F.col("execution_start_date")).cast("double")
    cut = feats.select(micros.alias("__t")).approxQuantile("__t", [train_fraction], 0.001)
    cutoff = cut[0] if cut else float("inf")
    labelled = feats.withColumn("in_training", micros <= F.lit(cutoff))
    model = failure_pipeline().fit(labelled.filter(F.col("in_training")))
    scored = model.transform(labelled)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "task_key", "task_name", "execution_start_date", prob.alias("failure_probability"),
        (prob >= 0.5).alias("predicted_failure"), (F.col("failed") == 1.0).alias("failed"), "in_training",
    )
