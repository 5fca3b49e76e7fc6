"""Streaming jobs over the backup log."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    expr,
    lead,
    lit,
    to_date,
    trunc,
)

from rackledger.functions.dates import minute_number, start_of_hour
from rackledger.scratch import materialize_with
from rackledger.sinks.merging import get_unapplied_lines, upsert
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.backup_log import HAS_ENDED, SUCCEEDED, FAILED_OR_MISSED
from rackledger.sources.landing import Landing
from rackledger.streaming.running import (
    CATCH_UP,
    TriggerConfig,
    for_each_batch,
    run_stream,
)

# A log line is late if it is reported more than this many hours after its job finished.
LATE_AFTER_HOURS = 48

# An attempt that starts more than this many minutes after the previous one begins a new session. Must be at least 60.
SESSION_GAP_MINUTES = 60

# Parquet data skipping works on these minute numbers, but not on the TIMESTAMP_NTZ columns they are derived from.
_SESSION_MINUTES = {
    "first_minute": "first_started_at",
    "last_minute": "last_started_at",
}


def stream_backup_hourly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Count finished backups per server and hour in the ``backup_hourly`` table, and return it.

    Duplicate log lines are counted once, and a late line updates the hour in which its job finished.
    """
    warehouse = Warehouse(spark, target)
    lines = Landing(spark, source).stream("backup_log", trigger.files_per_batch)
    finished = lines.filter(
        "job_status IN ('success', 'failed') AND finished_at IS NOT NULL"
    )
    run_stream(
        for_each_batch(finished, partial(_upsert_hourly_totals, warehouse)),
        warehouse,
        "backup_hourly",
        trigger,
    )
    return warehouse.table("backup_hourly").read()


def stream_backup_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Sessionize each client's attempts and retries into the ``backup_sessions`` table, and return it.

    A session is marked ``succeeded`` if any attempt or retry succeeded. A late log line can merge two sessions.
    """
    warehouse = Warehouse(spark, target)
    lines = Landing(spark, source).stream("backup_log", trigger.files_per_batch)
    attempts = lines.filter(
        f"{HAS_ENDED} AND client_name IS NOT NULL AND started_at IS NOT NULL"
    )
    writer = for_each_batch(attempts, partial(_upsert_sessions, warehouse))
    run_stream(writer, warehouse, "backup_sessions", trigger)
    return warehouse.table("backup_sessions").read().drop(*_SESSION_MINUTES)


def stream_silent_servers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain and return the ``silent_servers`` table, with one alert for each day a listed server did not report.

    An alert is removed if log lines for that day arrive late.
    """
    landing = Landing(spark, source)
    warehouse = Warehouse(spark, target)
    lines = landing.stream("backup_log", trigger.files_per_batch)
    report_dates = lines.select(
        "server_name", to_date("reported_at").alias("heard_date")
    )
    writer = for_each_batch(
        report_dates, partial(_store_alerts, warehouse, landing.table("backup_servers"))
    )
    run_stream(writer, warehouse, "silent_servers", trigger)
    return warehouse.table("silent_servers").read()


def find_silent_days(
    servers: DataFrame,
    report_dates: DataFrame,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Return the days from ``start_date`` to ``end_date`` missing from each server's distinct ``heard_date`` values."""
    server_names = servers.select("server_name").distinct()
    # A sentinel row with a null date covers the period before each server's first report.
    boundaries = report_dates.join(server_names, "server_name").unionByName(
        server_names, allowMissingColumns=True
    )
    next_report_date = lead("heard_date").over(
        Window.partitionBy("server_name").orderBy("heard_date")
    )
    gaps = boundaries.withColumns(
        {
            "first_silent": coalesce(date_add("heard_date", 1), lit(start_date)),
            "last_silent": coalesce(date_sub(next_report_date, 1), lit(end_date)),
        }
    )
    return gaps.filter("first_silent <= last_silent").selectExpr(
        "server_name",
        "explode(sequence(first_silent, last_silent)) AS silent_date",
        "heard_date AS last_heard_date",
    )


def _upsert_hourly_totals(warehouse: Warehouse, lines: DataFrame) -> None:
    table = warehouse.table("backup_hourly")
    ledger = warehouse.state("backup_hourly_lines")
    required_columns = ("server_name", "job_status", "finished_at", "size_bytes")
    new_lines, commit_metadata = get_unapplied_lines(
        ledger, table, lines, required_columns
    )
    changes = new_lines.withColumn(
        "hour_start", start_of_hour(col("finished_at"))
    ).selectExpr(
        "server_name",
        "hour_start",
        "1L AS finished",
        "bigint(job_status = 'failed') AS failed",
        f"if({SUCCEEDED}, zeroifnull(size_bytes), 0) AS stored_bytes",
        f"bigint(reported_at > finished_at + INTERVAL {LATE_AFTER_HOURS} HOURS) AS late_lines",
    )
    upsert(
        table,
        _aggregate_by_hour(changes),
        to_date("hour_start"),
        _aggregate_by_hour,
        commit_metadata,
    )


def _aggregate_by_hour(rows: DataFrame) -> DataFrame:
    counters = ("finished", "failed", "stored_bytes", "late_lines")
    return rows.groupBy("server_name", "hour_start").agg(
        *(F.sum(name).alias(name) for name in counters)
    )


def _upsert_sessions(warehouse: Warehouse, lines: DataFrame) -> None:
    table = warehouse.table("backup_sessions")
    ledger = warehouse.state("backup_sessions_lines")
    new_lines, commit_metadata = get_unapplied_lines(
        ledger, table, lines, ("client_name", "job_status", "started_at")
    )
    # Attempts in the same clock hour always share a session, so pre-aggregate to at most 24 rows per client and day.
    partial_sessions = new_lines.groupBy(
        "client_name", start_of_hour(col("started_at")).alias("hour_start")
    ).agg(
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        count("*").alias("attempts"),
        expr(f"count_if({FAILED_OR_MISSED}) AS bad_attempts"),
    )
    partial_sessions = partial_sessions.drop("hour_start")
    partition_date = to_date("last_started_at")
    minute_cols = {
        name: minute_number(col(timestamp_col))
        for name, timestamp_col in _SESSION_MINUTES.items()
    }
    if not table.exists():
        table.update(
            _merge_sessions(partial_sessions).withColumns(minute_cols),
            partition_date,
            notes=commit_metadata,
        )
        return

    # Reopen only sessions within the session gap of the same client's new attempts, and rewrite only their partitions.
    low = minute_cols["first_minute"] - SESSION_GAP_MINUTES
    high = minute_cols["last_minute"] + SESSION_GAP_MINUTES
    partial_sessions, min_minute, max_minute = materialize_with(
        partial_sessions, F.min(low), F.max(high)
    )
    new_ranges = partial_sessions.select(
        col("client_name").alias("client"), low.alias("low"), high.alias("high")
    )
    candidates = table.read(
        where=(col("last_minute") >= min_minute) & (col("first_minute") <= max_minute)
    )
    overlap_condition = expr(
        "client_name = client AND last_minute >= low AND first_minute <= high"
    )
    reopened = candidates.join(new_ranges, overlap_condition, "left_semi")
    reopened, affected_dates = materialize_with(
        reopened.select(partial_sessions.columns),
        collect_set(partition_date.cast("string")),
    )
    unchanged = table.read(affected_dates).join(
        reopened, ["client_name", "first_started_at"], "left_anti"
    )
    table.update(
        unchanged.unionByName(
            _merge_sessions(reopened.union(partial_sessions)).withColumns(minute_cols)
        ),
        partition_date,
        affected_dates,
        commit_metadata,
    )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    client_window = Window.partitionBy("client_name").orderBy("first_started_at")
    previous_end = F.max("last_started_at").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_started_at") > previous_end + timedelta(
        minutes=SESSION_GAP_MINUTES
    )
    return (
        partial_sessions.withColumn("opens_session", is_new_session)
        .withColumn("session_no", count_if("opens_session").over(client_window))
        .groupBy("client_name", "session_no")
        .agg(
            F.min("first_started_at").alias("first_started_at"),
            F.max("last_started_at").alias("last_started_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("bad_attempts").alias("bad_attempts"),
        )
        .selectExpr("* EXCEPT (session_no)", "bad_attempts < attempts AS succeeded")
    )


def _store_alerts(warehouse: Warehouse, servers: DataFrame, batch: DataFrame) -> None:
    state_table = warehouse.state("heard_servers")
    upsert(
        state_table,
        batch.distinct(),
        trunc("heard_date", "month"),
        lambda rows: rows.distinct(),
    )
    start_date, end_date = (
        state_table.read().agg(F.min("heard_date"), F.max("heard_date")).first()
    )
    warehouse.table("silent_servers").replace(
        find_silent_days(servers, state_table.read(), start_date, end_date)
    )
