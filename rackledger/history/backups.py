"""Backup history with one row per job, merged from overlapping daily reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct, to_date

from rackledger.scratch import scratch_scope
from rackledger.sinks.merging import (
    collect_partition_names,
    get_unapplied_lines,
    upsert,
)
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing

JOB_VALUE_COLUMNS = (
    "server_name",
    "client_name",
    "backup_level",
    "job_status",
    "started_at",
    "finished_at",
    "size_bytes",
)


def backup_history_merge(
    spark: SparkSession, source: str, target: str | None = None, days_per_load: int = 14
) -> DataFrame:
    """Merge the landed backup log into ``backup_history`` in batches of report dates, and return the table."""
    log_df = Landing(spark, source).table("backup_log")
    warehouse = Warehouse(spark, target)
    report_date = to_date("reported_at")
    dates = list(map(date.fromisoformat, collect_partition_names(log_df, report_date)))
    date_batches = (
        dates[start : start + days_per_load]
        for start in range(0, len(dates), days_per_load)
    )
    for batch_df in [
        log_df.filter(report_date.between(batch[0], batch[-1]))
        for batch in date_batches
    ] or [log_df]:
        merge_lines(warehouse, batch_df)
    return warehouse.table("backup_history").read()


@scratch_scope()
def merge_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert jobs from log lines. The merge is idempotent and accepts lines in any order."""
    table = warehouse.table("backup_history")
    new_lines_df, metadata = get_unapplied_lines(
        warehouse.state("backup_history_lines"), table, lines, JOB_VALUE_COLUMNS
    )
    changes_df = new_lines_df.selectExpr(
        "job_id",
        *JOB_VALUE_COLUMNS,
        "reported_at AS first_reported_at",
        "reported_at AS last_reported_at",
        "1L AS reports",
    )
    # Job IDs increase over time and a job only reappears for a few days, so older partitions are rarely scanned.
    upsert(
        table,
        changes_df,
        to_date("first_reported_at"),
        _deduplicate_jobs,
        metadata,
        key="job_id",
    )


def _deduplicate_jobs(rows: DataFrame) -> DataFrame:
    jobs_df = rows.groupBy("job_id").agg(
        max_by(struct(*JOB_VALUE_COLUMNS), "last_reported_at").alias("newest"),
        F.min("first_reported_at").alias("first_reported_at"),
        F.max("last_reported_at").alias("last_reported_at"),
        F.sum("reports").alias("reports"),
    )
    return jobs_df.select(
        "job_id", "newest.*", "first_reported_at", "last_reported_at", "reports"
    )
