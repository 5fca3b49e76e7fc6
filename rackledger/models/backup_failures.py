"""Backup failure prediction."""

import uuid
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    hour,
    log1p,
    rint,
    to_date,
    unix_date,
    zeroifnull,
)

from rackledger.defaults import TRAINING_CUTOFF
from rackledger.models.holdout import is_training, report_model_metrics
from rackledger.operators.joins import join_summary
from rackledger.scratch import materialize, materialize_all
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.backup_log import HAS_ENDED, FAILED_OR_MISSED, read_latest_jobs
from rackledger.sources.landing import Landing

# Dimensions whose failure history is used as features. A slot is a backup level at an hour of the day.
RISK_DIMENSIONS = ("client_name", "server_name", "slot")

# Pseudo-count of jobs used to smooth each failure rate toward the overall rate.
PRIOR_JOBS = 10

_NUM_FEATURES = 2 * len(RISK_DIMENSIONS)
_FEATURE_BIN_WIDTH = 0.25
_RISK_STEPS = 10_000


def backup_failure_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the probability that each job started since ``cutoff`` fails or is missed.

    A logistic regression uses the failure history of the job's client, server and slot up to the previous day.
    It is trained on the jobs started before ``cutoff`` and saved. The model path and evaluation metrics are
    written to the table ``backup_failure_model_quality``.
    """
    warehouse = Warehouse(spark, target)
    columns = (
        "server_name",
        "client_name",
        "backup_level",
        "started_at",
        "finished_at",
    )
    jobs = materialize(
        read_latest_jobs(Landing(spark, source), *columns, "job_status")
        .filter(f"{HAS_ENDED} AND started_at IS NOT NULL")
        .withColumns(
            {"went_wrong": F.expr(FAILED_OR_MISSED), "is_training": is_training(cutoff)}
        )
    )
    features = materialize(build_failure_features(jobs))
    model_path = (warehouse.root / "models" / "backup_failure" / uuid.uuid4().hex).path
    fit_failure_model(features.filter("is_training")).save(model_path)
    predictions = score_failures(
        LogisticRegressionModel.load(model_path), features.filter("NOT is_training")
    )
    report_model_metrics(
        warehouse.table("backup_failure_model_quality"),
        evaluate_failure_model(predictions),
        model_path,
    )
    return predictions


def build_failure_features(jobs: DataFrame) -> DataFrame:
    """Return each job's point-in-time features as ``track_records``, with ``went_wrong`` and ``is_training``."""
    base_rate = (
        jobs.filter("is_training")
        .selectExpr("(count_if(went_wrong) + 1) / (count(*) + 2)")
        .first()[0]
    )
    slot = concat_ws(" at ", "backup_level", hour("started_at"))
    jobs = enriched = jobs.withColumns(
        {"day": unix_date(to_date("started_at")), "slot": slot}
    )
    # Materialize the histories so Spark knows which are small enough to broadcast before it shuffles the jobs.
    histories = materialize_all(
        *(
            _compute_historical_log_odds(jobs, dimension, base_rate)
            for dimension in RISK_DIMENSIONS
        )
    )
    for dimension, history in zip(RISK_DIMENSIONS, histories):
        enriched = join_summary(enriched, history, [dimension, "day"])
    features = concat(
        *(
            F.expr(f"coalesce({dimension}_record, array(0D, 0D))")
            for dimension in RISK_DIMENSIONS
        )
    )
    return enriched.select(
        "job_id", "went_wrong", "is_training", features.alias("track_records")
    )


def fit_failure_model(features: DataFrame) -> LogisticRegressionModel:
    """Fit on one weighted row per label and binned feature vector, so that iterations don't scan every job."""
    bin_counts = features.groupBy(
        array(
            *(
                rint(col("track_records")[i] / _FEATURE_BIN_WIDTH) * _FEATURE_BIN_WIDTH
                for i in range(_NUM_FEATURES)
            )
        ),
        col("went_wrong").cast("double"),
    ).count()
    # Add one all-zero example per class so the fit is defined for single-class or empty training data.
    pseudo_examples = features.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {_NUM_FEATURES})", "double(id)", "1L"
    )
    training_df = materialize(
        bin_counts.union(pseudo_examples).toDF("features", "label", "jobs")
    )
    regression = LogisticRegression(
        weightCol="jobs", regParam=0.002, maxIter=25, tol=1e-4
    )
    return regression.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )


def score_failures(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    scored = model.transform(
        features.withColumn("features", array_to_vector("track_records"))
    )
    return scored.select(
        "job_id", "went_wrong", vector_to_array("probability")[1].alias("risk")
    )


def evaluate_failure_model(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the mean squared error (Brier score) of the predicted risks."""
    risk_bins = predictions.groupBy(floor(col("risk") * _RISK_STEPS).alias("step")).agg(
        F.expr("double(count_if(went_wrong)) AS bad"),
        F.expr("double(count_if(NOT went_wrong)) AS good"),
        F.expr("sum(pow(risk - double(went_wrong), 2)) AS squared_error"),
    )
    return risk_bins.withColumn(
        "good_up_to", F.sum("good").over(Window.orderBy("step"))
    ).selectExpr(
        "bigint(zeroifnull(sum(bad + good))) AS jobs",
        "try_divide(sum(bad * (good_up_to - good / 2)), sum(bad) * sum(good)) AS area_under_roc",
        "sum(squared_error) / sum(bad + good) AS mean_squared_error",
    )


def _compute_historical_log_odds(
    jobs: DataFrame, dimension: str, base_rate: float
) -> DataFrame:
    """Compute cumulative and previous-day failure log odds relative to the base rate, per dimension value and day."""
    # To avoid leakage, a holdout job's outcome only counts from the day it finished, and never if it didn't finish.
    known_at = "CASE WHEN is_training THEN started_at WHEN finished_at >= started_at THEN finished_at END"
    events = jobs.selectExpr(
        dimension,
        f"stack(2, started_at, 0, 0, {known_at}, 1, int(went_wrong)) AS (moment, jobs, bad)",
    )
    daily_counts = (
        events.filter("moment IS NOT NULL")
        .groupBy(dimension, unix_date(to_date("moment")).alias("day"))
        .agg(F.sum("jobs").alias("jobs"), F.sum("bad").alias("bad"))
    )

    def compute_log_odds_ratio(window_start: int) -> Column:
        window = (
            Window.partitionBy(dimension).orderBy("day").rangeBetween(window_start, -1)
        )
        failures, successes = (
            zeroifnull(F.sum(F.expr(expr)).over(window))
            for expr in ("bad", "jobs - bad")
        )
        return log1p(failures / (PRIOR_JOBS * base_rate)) - log1p(
            successes / (PRIOR_JOBS * (1 - base_rate))
        )

    features = array(
        compute_log_odds_ratio(Window.unboundedPreceding), compute_log_odds_ratio(-1)
    )
    return daily_counts.select(dimension, "day", features.alias(f"{dimension}_record"))
