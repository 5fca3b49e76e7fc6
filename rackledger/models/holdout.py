"""Time-based holdout evaluation for backup models: train on jobs started before a cutoff and score the rest."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rackledger.functions.dates import timestamp_ntz_literal
from rackledger.sinks.warehouse import Table

log = logging.getLogger(__name__)


def is_training(cutoff: datetime) -> Column:
    return col("started_at") < timestamp_ntz_literal(cutoff)


def report_model_metrics(table: Table, metrics: DataFrame, model_path: str) -> None:
    """Write and log a model's single row of ``metrics``, along with its ``model_path``."""
    stored = table.replace(metrics.withColumn("model_path", lit(model_path)))
    log.info("model quality: %s", stored.first().asDict())
