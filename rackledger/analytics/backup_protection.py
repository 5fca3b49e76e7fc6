"""Backup protection metrics: coverage, failure streaks, gaps between restore points and restorability.

Jobs can be heavily skewed towards a single client. To handle this, ordered computations run in two phases:
first per client and minute, then per client over only the results at the minute boundaries.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from rackledger.defaults import BACKUP_CUTOFF
from rackledger.functions.dates import (
    SECONDS_PER_HOUR,
    timestamp_ntz_literal,
    minute_number,
    parse_time,
    seconds_between,
)
from rackledger.functions.text import folded, is_ip_address, machine_key
from rackledger.loaders.backups import client_rows
from rackledger.loaders.inventory import read_all_runs, read_latest_run
from rackledger.loaders.inventory_columns import VMS
from rackledger.operators.chains import traverse_parent_chains
from rackledger.operators.columns import union_by_name
from rackledger.operators.joins import join_summary
from rackledger.operators.ordered import stratified_sample
from rackledger.scratch import materialize
from rackledger.sources.backup_log import (
    HAS_ENDED,
    SUCCEEDED,
    FAILED_OR_MISSED,
    read_latest_jobs,
)
from rackledger.sources.landing import Landing


def vm_backup_coverage(
    spark: SparkSession,
    source: str,
    as_of: datetime = BACKUP_CUTOFF,
    max_age_hours: int = 48,
) -> DataFrame:
    """Classify each current VM as protected, stale or unprotected based on its last successful backup."""
    landing = Landing(spark, source)
    vms = read_latest_run(landing, VMS.only("vm_name", "power_state"))
    backup_stats = (
        read_latest_jobs(landing, "client_name", "job_status", "finished_at")
        .groupBy(machine_key("client_name").alias("machine"))
        .agg(
            count("*").alias("jobs"),
            expr(f"max(finished_at) FILTER (WHERE {SUCCEEDED}) AS last_success"),
        )
    )
    clients = client_rows(landing.payloads("export_files"))
    exported_clients = clients.select(
        machine_key("client").alias("machine"), lit(True).alias("exported")
    ).distinct()
    known_clients = backup_stats.join(exported_clients, "machine", "full")
    is_recent = col("last_success") >= timestamp_ntz_literal(
        as_of - timedelta(hours=max_age_hours)
    )
    return join_summary(
        vms.withColumn("machine", machine_key("vm_name")), known_clients, "machine"
    ).select(
        "resource_id",
        "vm_name",
        "power_state",
        zeroifnull("jobs").alias("jobs"),
        col("last_success").alias("last_success_at"),
        isnotnull("exported").alias("in_client_export"),
        when(is_recent, "protected")
        .when(~is_recent, "stale")
        .otherwise("unprotected")
        .alias("coverage"),
    )


def stale_backup_clients(
    spark: SparkSession,
    source: str,
    as_of: datetime = BACKUP_CUTOFF,
    max_age_hours: int = 72,
) -> DataFrame:
    """Return registered backup clients that no appliance has seen within ``max_age_hours``.

    Clients named by IP address use the full address as their machine key.
    """
    clients = client_rows(Landing(spark, source).payloads("export_files"))
    client_key = when(is_ip_address("client"), folded("client")).otherwise(
        machine_key("client")
    )
    machines = clients.groupBy(client_key.alias("machine_key")).agg(
        count_distinct("appliance").alias("appliances"),
        F.max(parse_time(col("last_seen"))).alias("last_seen_at"),
    )
    is_recent = col("last_seen_at") >= timestamp_ntz_literal(
        as_of - timedelta(hours=max_age_hours)
    )
    return machines.filter(isnotnull("machine_key") & ~is_recent.eqNullSafe(True))


def backup_failure_streaks(
    spark: SparkSession, source: str, min_jobs: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_jobs`` consecutive failed or missed backups per client, with recovery times."""
    landing = Landing(spark, source)
    jobs = read_latest_jobs(landing, "client_name", "job_status", "started_at")
    # An interval is zero or more consecutive failed or missed jobs, plus the success that ends them, if any.
    intervals = jobs.filter(
        f"{HAS_ENDED} AND client_name IS NOT NULL AND started_at IS NOT NULL"
    ).selectExpr(
        "client_name",
        "struct(started_at, job_id) AS first_job",
        f"bigint({FAILED_OR_MISSED}) AS jobs",
        f"if({FAILED_OR_MISSED}, started_at, NULL) AS last_started_at",
        f"if({SUCCEEDED}, started_at, NULL) AS recovered_at",
    )
    minute_intervals = _merge_intervals_without_success(
        intervals, minute_number(col("first_job.started_at"))
    )
    # An interval between two successes in the same minute needs no further merging, so it gets its own bucket.
    is_final = expr("successes_before > 0 AND recovered_at IS NOT NULL")
    candidates = minute_intervals.filter(~is_final | (col("jobs") >= min_jobs))
    streaks = _merge_intervals_without_success(
        candidates, when(is_final, col("first_job.job_id"))
    )
    return streaks.filter(col("jobs") >= min_jobs).selectExpr(
        "first_job.job_id AS first_job_id",
        "client_name",
        "jobs",
        "first_job.started_at AS first_started_at",
        "last_started_at",
        "recovered_at",
    )


def backup_recovery_gaps(
    spark: SparkSession,
    source: str,
    as_of: datetime = BACKUP_CUTOFF,
    objective_hours: int = 36,
) -> DataFrame:
    """Compute each client's longest restore point gap and count its recovery point objective (RPO) breaches."""
    cutoff = timestamp_ntz_literal(as_of)
    jobs = read_latest_jobs(
        Landing(spark, source), "client_name", "job_status", "finished_at"
    )
    restore_point = when(
        expr(SUCCEEDED) & (col("finished_at") <= cutoff), col("finished_at")
    )
    # A span summarizes consecutive restore points and the gaps between them.
    spans = (
        jobs.filter("client_name IS NOT NULL")
        .select("client_name", restore_point.alias("first_point"))
        .distinct()
        .selectExpr(
            "*",
            "first_point AS last_point",
            "bigint(first_point IS NOT NULL) AS restore_points",
            "NULL AS longest",
            "0L AS breaches",
        )
    )
    objective_seconds = objective_hours * SECONDS_PER_HOUR
    bucketed_spans = spans.withColumn("minute", minute_number(col("first_point")))
    minute_spans = _merge_spans(
        bucketed_spans, ["client_name", "minute"], objective_seconds, until=lit(None)
    )
    return _merge_spans(
        minute_spans, ["client_name"], objective_seconds, until=cutoff
    ).selectExpr(
        "client_name",
        "restore_points",
        "bigint(-longest.negated_seconds) AS longest_gap_seconds",
        "longest.opened_at AS longest_gap_from",
        "breaches",
    )


def backup_failures_by_host(spark: SparkSession, source: str) -> DataFrame:
    """Compute the backup failure rate per host, attributing each job to its VM's last known host on that day.

    Jobs and placements are both pre-aggregated to one row per machine and day before the window-based as-of join.
    """
    landing = Landing(spark, source)
    daily_job_counts = (
        read_latest_jobs(landing, "client_name", "job_status", "started_at")
        .filter(f"{HAS_ENDED} AND started_at IS NOT NULL")
        .groupBy(
            machine_key("client_name").alias("machine"),
            to_date("started_at").alias("day"),
        )
        .agg(
            count("*").alias("jobs"), expr(f"count_if({FAILED_OR_MISSED}) AS bad_jobs")
        )
    )
    placements = (
        read_all_runs(landing, VMS.only("vm_name", "current_host"))
        .filter("current_host IS NOT NULL")
        .groupBy(machine_key("vm_name").alias("machine"), col("run_date").alias("day"))
        .agg(F.min(struct("resource_id", "current_host")).alias("placement"))
    )
    timeline = union_by_name([daily_job_counts, placements]).filter(
        "machine IS NOT NULL"
    )
    as_of_window = Window.partitionBy("machine").orderBy("day", isnull("placement"))
    forward_filled = timeline.withColumn(
        "placement", last("placement", ignorenulls=True).over(as_of_window)
    )
    return (
        forward_filled.filter("jobs IS NOT NULL AND placement IS NOT NULL")
        .groupBy("placement.current_host")
        .agg(
            F.sum("jobs").alias("jobs"),
            F.sum("bad_jobs").alias("bad_jobs"),
            count_distinct("placement.resource_id").alias("vms"),
        )
        .withColumn("failure_rate", expr("bad_jobs / jobs"))
    )


def backup_restore_chains(spark: SparkSession, source: str) -> DataFrame:
    """Trace each successful backup to its base full backup and total the jobs and bytes needed to restore it."""
    landing = Landing(spark, source)
    jobs = read_latest_jobs(
        landing, "parent_job_id", "backup_level", "job_status", "size_bytes"
    ).filter(SUCCEEDED)
    nodes = jobs.selectExpr(
        "job_id AS node",
        "if(backup_level <=> 'full', NULL, parent_job_id) AS parent",
        "zeroifnull(size_bytes) AS weight",
        "if(backup_level = 'full', job_id, NULL) AS label",
    )
    return traverse_parent_chains(nodes, measure_loops=True).selectExpr(
        "node AS job_id",
        "last_label IS NOT NULL AS restorable",
        "last_label AS full_job_id",
        "int(length) AS chain_jobs",
        "weight AS chain_bytes",
    )


def restore_test_sample(
    spark: SparkSession, source: str, seed: int = 0, one_in: int = 100
) -> DataFrame:
    """Draw a reproducible random sample of successful backups for restore tests, stratified by server."""
    landing = Landing(spark, source)
    jobs = read_latest_jobs(
        landing, "server_name", "client_name", "job_status", "started_at"
    ).filter(SUCCEEDED)
    return stratified_sample(
        materialize(jobs), "server_name", "job_id", one_in, seed
    ).selectExpr(
        "server_name",
        "int(pick_no) AS pick_no",
        "stratum_rows AS eligible_jobs",
        "job_id",
        "client_name",
        "started_at",
    )


def _merge_intervals_without_success(intervals: DataFrame, bucket: Column) -> DataFrame:
    """Merge each interval that has no successful job into the next one for the same client and bucket."""
    window = Window.partitionBy("client_name", "block").orderBy("first_job")
    successes_before = count("recovered_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("block", bucket)
        .withColumn("successes_before", successes_before)
        .groupBy("client_name", "block", "successes_before")
        .agg(
            F.min("first_job").alias("first_job"),
            F.sum("jobs").alias("jobs"),
            F.max("last_started_at").alias("last_started_at"),
            F.max("recovered_at").alias("recovered_at"),
        )
    )


def _merge_spans(
    spans: DataFrame, keys: list[str], objective_seconds: int, until: Column
) -> DataFrame:
    """Merge spans into one per key, measuring the gap after each span. The last gap ends at ``until``."""
    next_point = lead("first_point").over(
        Window.partitionBy(*keys).orderBy("first_point")
    )
    gaps = spans.withColumn(
        "gap", seconds_between(col("last_point"), coalesce(next_point, until))
    )
    gap_expr = "if(gap IS NULL, NULL, struct(-gap AS negated_seconds, last_point AS opened_at))"
    return gaps.groupBy(*keys).agg(
        F.min("first_point").alias("first_point"),
        F.max("last_point").alias("last_point"),
        F.sum("restore_points").alias("restore_points"),
        expr(f"min(least(longest, {gap_expr})) AS longest"),
        expr(f"sum(breaches) + count_if(gap > {objective_seconds}) AS breaches"),
    )
