"""Backup server activity metrics: volume, concurrency, top clients, error patterns and size anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    lower,
    percentile_approx,
    regexp_extract,
    regexp_replace,
    row_number,
    sequence,
    to_date,
    trim,
    try_divide,
    unix_date,
    when,
)

from rackledger.functions.dates import SECONDS_PER_DAY, seconds_between, start_of_hour
from rackledger.functions.numbers import total
from rackledger.functions.text import machine_key, null_if_empty
from rackledger.operators.columns import union_by_name
from rackledger.operators.ordered import with_group_median
from rackledger.scratch import materialize
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.backup_log import SUCCEEDED, FAILED_OR_MISSED, read_latest_jobs
from rackledger.sources.landing import Landing

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def backup_daily_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate job outcomes and stored bytes per server and day, with a rolling 7-day success rate."""
    landing = Landing(spark, source)
    jobs = read_latest_jobs(
        landing, "server_name", "client_name", "job_status", "started_at", "size_bytes"
    )
    daily_stats = (
        jobs.filter("started_at IS NOT NULL")
        .groupBy("server_name", to_date("started_at").alias("job_date"))
        .agg(
            count("*").alias("jobs"),
            expr(f"count_if({SUCCEEDED}) AS succeeded"),
            expr("count_if(job_status = 'failed') AS failed"),
            expr("count_if(job_status = 'missed') AS missed"),
            count_distinct("client_name").alias("clients"),
            total(when(expr(SUCCEEDED), col("size_bytes"))).alias("stored_bytes"),
        )
    )
    window_7d = (
        Window.partitionBy("server_name")
        .orderBy(unix_date("job_date"))
        .rangeBetween(-6, 0)
    )
    ended_count = expr("succeeded + failed + missed")
    return daily_stats.withColumns(
        {
            "success_rate": try_divide("succeeded", ended_count),
            "success_rate_7d": try_divide(
                F.sum("succeeded").over(window_7d), F.sum(ended_count).over(window_7d)
            ),
        }
    )


def backup_peak_concurrency(spark: SparkSession, source: str) -> DataFrame:
    """Compute peak job concurrency, the time of the peak and total busy time per server and day.

    Job intervals are split at hour boundaries, so a sweep line over distinct timestamps can run independently per
    server and hour. An interval covering a full day is not split and adds to that day's baseline concurrency.
    """
    jobs = read_latest_jobs(
        Landing(spark, source), "server_name", "started_at", "finished_at"
    )
    daily_intervals = (
        jobs.filter("finished_at > started_at")
        .withColumn(
            "day",
            expr(
                "explode(sequence(date(started_at), date(finished_at - INTERVAL 1 MICROSECOND)))"
            ),
        )
        .selectExpr(
            "server_name",
            "greatest(started_at, CAST(day AS timestamp_ntz)) AS begins",
            "least(finished_at, CAST(day AS timestamp_ntz) + INTERVAL 24 HOURS) AS ends",
            "ends - begins = INTERVAL 24 HOURS AS is_whole_day",
        )
    )
    sequence_end = expr("if(is_whole_day, begins, ends - INTERVAL 1 MICROSECOND)")
    hours = sequence(
        start_of_hour(col("begins")), sequence_end, expr("INTERVAL 1 HOUR")
    )
    partition_keys = ("server_name", "is_whole_day", "hour_start")
    events = daily_intervals.withColumn("hour_start", explode(hours)).selectExpr(
        *partition_keys,
        "stack(2, greatest(begins, hour_start), 1, least(ends, hour_start + INTERVAL 1 HOUR), -1) AS (moment, change)",
    )
    # Summing the deltas per timestamp also prevents back-to-back jobs from counting as concurrent.
    net_deltas = events.groupBy(*partition_keys, "moment").agg(
        F.sum("change").alias("change")
    )
    sweep_window = Window.partitionBy(*partition_keys).orderBy("moment")
    concurrency = net_deltas.withColumns(
        {
            "active": F.sum("change").over(
                sweep_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "lasts_until": lead("moment").over(sweep_window),
        }
    )
    daily_stats = (
        concurrency.filter("active > 0")
        .groupBy("server_name", to_date("hour_start").alias("load_date"))
        .agg(
            expr(
                "min(struct(-active AS negated_jobs, moment)) FILTER (WHERE NOT is_whole_day) AS peak"
            ),
            expr("max(if(is_whole_day, active, 0)) AS all_day_jobs"),
            F.sum(seconds_between(col("moment"), col("lasts_until"))).alias("busy"),
        )
    )
    return daily_stats.selectExpr(
        "server_name",
        "load_date",
        "all_day_jobs - zeroifnull(peak.negated_jobs) AS peak_jobs",
        "coalesce(peak.moment, CAST(load_date AS timestamp_ntz)) AS peak_at",
        f"if(all_day_jobs > 0, {SECONDS_PER_DAY}, bigint(busy)) AS busy_seconds",
    )


def backup_top_clients(spark: SparkSession, source: str, places: int = 5) -> DataFrame:
    """Return each server's top ``places`` clients by stored bytes, with their share of the server total.

    Spark applies the rank limit within each task before the shuffle, so no single task has to collect all of a
    server's clients.
    """
    landing = Landing(spark, source)
    client_totals = materialize(
        read_latest_jobs(
            landing, "server_name", "client_name", "job_status", "size_bytes"
        )
        .filter(f"{SUCCEEDED} AND client_name IS NOT NULL AND size_bytes > 0")
        .groupBy("server_name", "client_name")
        .agg(count("*").alias("jobs"), F.sum("size_bytes").alias("stored_bytes"))
    )
    rank_window = Window.partitionBy("server_name").orderBy(
        desc("stored_bytes"), "client_name"
    )
    top_clients = client_totals.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= places)
    server_totals = client_totals.groupBy("server_name").agg(
        expr("sum(double(stored_bytes)) AS server_bytes")
    )
    return top_clients.join(server_totals, "server_name").selectExpr(
        "server_name",
        "place",
        "client_name",
        "jobs",
        "stored_bytes",
        "stored_bytes / server_bytes AS server_share",
    )


def backup_error_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Group failed and missed jobs by the first line of their error message, with numbers masked."""
    landing = Landing(spark, source)
    jobs = read_latest_jobs(
        landing, "server_name", "client_name", "job_status", "started_at", "error_text"
    )
    first_line = lower(regexp_extract("error_text", r"\A[^\r\n]*", 0))
    pattern = trim(
        regexp_replace(regexp_replace(first_line, "[0-9]+", "#"), r"[ \t]+", " ")
    )
    return (
        jobs.filter(FAILED_OR_MISSED)
        .groupBy(coalesce(null_if_empty(pattern), lit("(none)")).alias("pattern"))
        .agg(
            count("*").alias("jobs"),
            count_distinct("server_name").alias("servers"),
            count_distinct("client_name").alias("clients"),
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
        )
    )


def backup_size_anomalies(
    spark: SparkSession, source: str, factor: int = 5, min_peers: int = 8
) -> DataFrame:
    """Flag backups that are more than ``factor`` times larger or smaller than their peer group's median.

    Peers share a server, client, policy and backup level. A spike suggests bulk changes; a drop suggests data loss.
    """
    group_keys = ["server_name", "client_name", "policy_name", "backup_level"]
    jobs = read_latest_jobs(
        Landing(spark, source), *group_keys, "job_status", "size_bytes"
    )
    eligible_jobs = materialize(
        jobs.filter(f"{SUCCEEDED} AND client_name IS NOT NULL AND size_bytes > 0")
    )
    return (
        with_group_median(eligible_jobs, group_keys, "size_bytes")
        .filter(col("row_count") >= min_peers)
        .filter(
            f"size_bytes > {factor} * median OR {factor} * double(size_bytes) < median"
        )
        .selectExpr(
            "job_id",
            "client_name",
            "backup_level",
            "size_bytes",
            "row_count AS peer_jobs",
            "median AS median_bytes",
            "size_bytes / median AS size_ratio",
        )
    )


def approx_backup_durations(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p95 and p99 durations of successful backups per policy and backup level.

    The quantile sketches are merged across tasks and have a rank error of at most 0.05% of a group's job count.
    """
    landing = Landing(spark, source)
    duration_stats = (
        read_latest_jobs(
            landing,
            "policy_name",
            "backup_level",
            "job_status",
            "started_at",
            "finished_at",
        )
        .filter(f"{SUCCEEDED} AND finished_at >= started_at")
        .withColumn(
            "seconds",
            seconds_between(col("started_at"), col("finished_at")).cast("double"),
        )
        .groupBy("policy_name", "backup_level")
        .agg(
            count("*").alias("jobs"),
            F.max("seconds").alias("max_seconds"),
            percentile_approx("seconds", [0.5, 0.95, 0.99], 2000).alias("quantiles"),
        )
    )
    return duration_stats.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p95_seconds",
        "quantiles[2] AS p99_seconds",
    )


def approx_protected_clients(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the number of distinct machines backed up per day, per week and overall.

    Writes one HyperLogLog sketch per day to the ``protected_client_sketches`` table. Longer periods are
    rolled up by merging the stored sketches, without rescanning the log.
    """
    log_records = (
        Landing(spark, source)
        .table("backup_log")
        .withColumn("machine", machine_key("client_name"))
    )
    daily_sketches = (
        log_records.filter(
            f"{SUCCEEDED} AND started_at IS NOT NULL AND machine IS NOT NULL"
        )
        .groupBy(to_date("started_at").alias("job_date"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("machine", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    stored_sketches = (
        Warehouse(spark, target)
        .table("protected_client_sketches")
        .replace(daily_sketches)
    )
    agg_exprs = (
        total("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("machines"),
    )
    periods = stored_sketches.selectExpr(
        "stack(2, 'day', job_date, 'week', trunc(job_date, 'week')) AS (grain, period_start)",
        "*",
    )
    overall = stored_sketches.agg(lit("all").alias("grain"), *agg_exprs)
    return union_by_name(
        [periods.groupBy("grain", "period_start").agg(*agg_exprs), overall]
    )
