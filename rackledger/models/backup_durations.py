"""Backup duration prediction."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, exp, expr, lit, to_json, when

from rackledger.defaults import TRAINING_CUTOFF
from rackledger.functions.dates import SECONDS_PER_HOUR, seconds_between
from rackledger.models.holdout import is_training, report_model_metrics
from rackledger.operators.columns import union_by_name
from rackledger.operators.joins import join_summary
from rackledger.scratch import materialize
from rackledger.sinks.warehouse import Table, Warehouse
from rackledger.sources.backup_log import SUCCEEDED, read_latest_jobs
from rackledger.sources.landing import Landing

# Additive terms of the log-duration model, from coarsest to finest.
DURATION_TERMS = {
    "policy": ("policy_name", "backup_level"),
    "client": ("client_name",),
    "client_level": ("client_name", "backup_level"),
}

# Pseudo-count of zero-effect jobs, used to shrink each effect toward zero.
_SHRINKAGE_JOBS = 0.25


def backup_duration_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the duration of each successful job started since ``cutoff`` from its client, policy and level.

    The model multiplies a baseline duration by a factor for each of :data:`DURATION_TERMS`. Unseen values get
    a factor of 1, so a new client falls back to its policy's typical duration. The model is stored in the
    table ``backup_duration_model``, and its holdout error in ``backup_duration_model_quality``.
    """
    warehouse = Warehouse(spark, target)
    columns = (
        "client_name",
        "policy_name",
        "backup_level",
        "job_status",
        "started_at",
        "finished_at",
    )
    duration_seconds = seconds_between(col("started_at"), col("finished_at")).cast(
        "double"
    )
    jobs = materialize(
        read_latest_jobs(Landing(spark, source), *columns)
        .filter(f"{SUCCEEDED} AND finished_at > started_at")
        .withColumns(
            {"actual_seconds": duration_seconds, "is_training": is_training(cutoff)}
        )
    )
    model_table = warehouse.table("backup_duration_model")
    fit_duration_model(jobs.filter("is_training"), model_table)
    predictions = score_durations(model_table, jobs.filter("NOT is_training"))
    metrics = predictions.selectExpr(
        "count(*) AS jobs",
        "avg(abs(ln(predicted_seconds / actual_seconds))) AS mean_log_error",
    )
    report_model_metrics(
        warehouse.table("backup_duration_model_quality"),
        metrics,
        model_table.location.path,
    )
    return predictions


def fit_duration_model(jobs: DataFrame, model_table: Table) -> None:
    """Store one ``effect`` per term and value, fitting each term to the residuals of the coarser terms."""
    groups = materialize(
        jobs.groupBy("client_name", "policy_name", "backup_level").agg(
            count("*").alias("jobs"),
            expr("percentile_approx(ln(actual_seconds), 0.5, 500) AS residual"),
        )
    )
    intercept = groups.selectExpr("sum(residual * jobs) / sum(jobs)").first()[0]
    intercept = math.log(SECONDS_PER_HOUR) if intercept is None else intercept
    groups = groups.withColumn("residual", col("residual") - intercept)
    term_effects = []
    for term in DURATION_TERMS:
        keyed = groups.withColumn("value", _term_value(term))
        shrunk_mean = expr(f"sum(residual * jobs) / (sum(jobs) + {_SHRINKAGE_JOBS}D)")
        effects = materialize(keyed.groupBy("value").agg(shrunk_mean.alias("effect")))
        residual = expr("residual - zeroifnull(effect)")
        groups = (
            join_summary(keyed, effects, "value")
            .withColumn("residual", residual)
            .drop("effect")
        )
        term_effects.append(effects.withColumn("term", lit(term)))
    model_table.replace(union_by_name(term_effects), {"typical_log_seconds": intercept})


def score_durations(model_table: Table, jobs: DataFrame) -> DataFrame:
    scored = jobs.withColumn(
        "log_seconds", lit(model_table.notes()["typical_log_seconds"])
    )
    for term in DURATION_TERMS:
        effects = model_table.read().filter(col("term") == term).drop("term")
        scored = join_summary(
            scored.withColumn("value", _term_value(term)), effects, "value"
        )
        scored = scored.withColumn(
            "log_seconds", expr("log_seconds + zeroifnull(effect)")
        ).drop("effect")
    return scored.select(
        "job_id", "actual_seconds", exp("log_seconds").alias("predicted_seconds")
    )


def _term_value(term: str) -> Column:
    """Serialize a term's columns into a JSON join key.

    Client terms have a null key for jobs without a client, so those jobs don't share a client effect.
    """
    columns = DURATION_TERMS[term]
    join_key = to_json(array(*columns))
    return (
        when(col("client_name").isNotNull(), join_key)
        if "client_name" in columns
        else join_key
    )
