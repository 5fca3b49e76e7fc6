"""Incremental extraction of backup reports. Each run requests only the time windows that are not yet covered.

All responses, successful or failed, are appended to one table in committed chunks. A state table tracks each server's
coverage as merged intervals, so a server with no failures has one row. Each run first merges the previous run's
responses into the coverage, so its cost depends on new and missing windows rather than on the size of the history.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, when
from pyspark.sql.types import StructType

from rackledger.defaults import FIRST_BACKUP_WINDOW
from rackledger.errors import LoadError
from rackledger.functions.dates import timestamp_ntz_literal
from rackledger.operators.intervals import find_gaps, merge_intervals
from rackledger.operators.joins import join_summary, find_missing_keys
from rackledger.scratch import scratch_scope
from rackledger.session import create_small_dataframe
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.backup_service import JOB_CELLS, is_good_report
from rackledger.sources.cells import read_cells
from rackledger.sources.delimited import parse_delimited_records
from rackledger.sources.landing import Landing
from rackledger.sources.services import Request, Service, fetch_in_chunks

REPLY_TABLE = "backup_window_replies"

_WINDOW_KEYS = ["server_name", "window_start"]
_COVERAGE_SCHEMA = "server_name string, start timestamp_ntz, end timestamp_ntz"
_REPLY_SCHEMA = (
    "server_name string, window_start timestamp_ntz, window_end timestamp_ntz, reply_id bigint, "
    "fetched_at timestamp_ntz, http_status int, body string, error_text string, run_no int, run_at timestamp_ntz"
)


def backup_window_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    request: Request | str | None = None,
    run_at: datetime | str | None = None,
    first_window: datetime = FIRST_BACKUP_WINDOW,
    window_hours: int = 24,
    max_in_flight: int = Service.max_in_flight,
) -> DataFrame:
    """Fetch each listed backup server's missing reports for closed time windows and return a summary of all runs.

    ``request`` is the function that calls the service, or its name as ``module:function``. The request key contains
    ``server_name``, ``window_start`` and ``window_end``. ``run_at`` defaults to the current time. Pass the same value
    again to resume an interrupted run.
    """
    store = WindowStore(
        Warehouse(spark, target), first_window, timedelta(hours=window_hours)
    )
    run_timestamp = (
        datetime.fromisoformat(run_at)
        if isinstance(run_at, str)
        else run_at or datetime.now()
    )
    store.extract(
        Service.of(request, max_in_flight),
        Landing(spark, source).table("backup_servers"),
        run_timestamp,
    )
    return store.summary()


class WindowStore:
    """Stores the responses of all runs for tumbling windows of a fixed ``length``, starting at ``first_window``."""

    def __init__(self, warehouse: Warehouse, first_window: datetime, length: timedelta):
        self.spark = warehouse.spark
        self.first_window = first_window
        self.length = length
        self.replies = warehouse.table(REPLY_TABLE)
        self.coverage = warehouse.state("backup_window_coverage")

    def extract(
        self, service: Service, servers_df: DataFrame, run_at: datetime
    ) -> None:
        """Request each window that ended by ``run_at`` and has no valid response, once per distinct ``server_name``.

        Failed requests do not block others. They are retried by the next run, but not when the same run is resumed.
        """
        run_no = self._start_or_resume(run_at)
        last_window_end = (
            self.first_window
            + (run_at - self.first_window) // self.length * self.length
        )
        server_names_df = servers_df.select("server_name").dropna()
        gaps_df = find_gaps(
            server_names_df,
            self.coverage.read(),
            timestamp_ntz_literal(self.first_window),
            timestamp_ntz_literal(last_window_end),
        )
        window_starts = explode(
            sequence("start", col("end") - self.length, lit(self.length))
        ).alias("window_start")
        # Requests are sent sorted by column order. Putting time first spreads a busy server's reports across chunks.
        windows_df = gaps_df.select(window_starts, "server_name").withColumn(
            "window_end", col("window_start") + self.length
        )
        run_columns = {"run_no": lit(run_no), "run_at": timestamp_ntz_literal(run_at)}
        output_columns = StructType.fromDDL(_REPLY_SCHEMA).names
        with scratch_scope():
            for responses_df in fetch_in_chunks(
                service,
                REPLY_TABLE,
                find_missing_keys(windows_df, self._of_last_run(), _WINDOW_KEYS),
            ):
                self.replies.append(
                    responses_df.withColumns(run_columns).select(*output_columns)
                )

    def jobs(self) -> DataFrame:
        """Return the jobs from all valid reports, each with its request's ``server_name`` and ``window_start``."""
        reports_df = (
            self.replies.read().filter(is_good_report()).select(*_WINDOW_KEYS, "body")
        )
        job_columns = read_cells(
            JOB_CELLS, *(name for name in JOB_CELLS if name not in _WINDOW_KEYS)
        )
        return parse_delimited_records(reports_df, "body").select(
            *_WINDOW_KEYS, *job_columns
        )

    def summary(self) -> DataFrame:
        """Return ``attempts``, ``answered_in``, ``jobs`` and ``running_jobs`` for each requested window.

        ``answered_in`` is the first successful run. A server's reports are complete up to ``covered_until``.
        """
        windows_df = (
            self.replies.read()
            .groupBy(*_WINDOW_KEYS, "window_end")
            .agg(
                count("*").cast("int").alias("attempts"),
                F.min(when(is_good_report(), col("run_no"))).alias("answered_in"),
            )
        )
        watermarks_df = windows_df.groupBy("server_name").agg(
            expr(
                "coalesce(min(window_start) FILTER (WHERE answered_in IS NULL), max(window_end)) AS covered_until"
            )
        )
        job_counts_df = (
            self.jobs()
            .groupBy(*_WINDOW_KEYS)
            .agg(
                count("*").alias("jobs"),
                expr("count_if(job_status = 'running') AS running_jobs"),
            )
        )
        window_stats_df = windows_df.join(job_counts_df, _WINDOW_KEYS, "left").fillna(
            0, ["jobs", "running_jobs"]
        )
        return join_summary(
            window_stats_df.drop("window_end"), watermarks_df, "server_name"
        )

    def _start_or_resume(self, run_at: datetime) -> int:
        """Return the run number for ``run_at``. A new run is committed together with its initial coverage."""
        window_offset = (self.first_window - datetime.min) % self.length
        window_grid = [self.length.total_seconds(), window_offset.total_seconds()]
        if not self.coverage.exists():
            self.replies.append(create_small_dataframe(self.spark, [], _REPLY_SCHEMA))
            initial_state = {
                "run_no": 0,
                "run_at": "",
                "replies_version": 0,
                "grid": window_grid,
            }
            self.coverage.replace(
                create_small_dataframe(self.spark, [], _COVERAGE_SCHEMA), initial_state
            )
        last_run = self.coverage.notes()
        if window_grid != last_run["grid"]:
            raise LoadError(
                "these windows would overlap the stored ones; keep their length and their time of day"
            )
        if run_at.isoformat() < last_run["run_at"]:
            raise LoadError(
                f"a later run, at {last_run['run_at']}, has started already"
            )
        if run_at.isoformat() == last_run["run_at"]:
            return last_run["run_no"]
        successful_windows_df = (
            self._of_last_run()
            .filter(is_good_report())
            .select(*_WINDOW_KEYS, "window_end")
        )
        new_run = {
            "run_no": last_run["run_no"] + 1,
            "run_at": run_at.isoformat(),
            "replies_version": self.replies.version(),
        }
        self.coverage.replace(
            merge_intervals(
                self.coverage.read().union(successful_windows_df), ["server_name"]
            ),
            new_run,
        )
        return new_run["run_no"]

    def _of_last_run(self) -> DataFrame:
        return self.replies.read(added_after=self.coverage.notes()["replies_version"])
