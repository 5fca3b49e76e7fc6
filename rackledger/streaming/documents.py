"""Streaming jobs over whole delimited documents: backup reports and file share exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from rackledger.loaders.nas import parse_share_records, build_share_report
from rackledger.operators.rows import get_latest_by_key
from rackledger.scratch import materialize
from rackledger.sinks.changes import append_changes, read_current_rows
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.backup_service import JOB_CELLS, is_good_report
from rackledger.sources.cells import read_cells
from rackledger.sources.delimited import parse_delimited_records
from rackledger.sources.landing import Landing
from rackledger.streaming.running import (
    CATCH_UP,
    TriggerConfig,
    for_each_numbered_batch,
    run_stream,
)

_REPORT_COLUMNS = ("server_name", "client_name", "job_id", "job_status", "size_bytes")


def stream_backup_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain and return the ``backup_reports`` table, with the records of the latest report for each link.

    A refetched report replaces its earlier rows, even if it is empty. Failed replies are quarantined.
    Each batch appends its own reports without reading the existing table.
    """
    warehouse = Warehouse(spark, target)
    replies = Landing(spark, source).stream("backup_replies", trigger.files_per_batch)
    reports = replies.filter("request_kind = 'report'").selectExpr(
        "request_key AS report_link",
        "* EXCEPT (request_kind, request_key)",
        "date(fetched_at) AS fetched_date",
    )
    run_stream(
        for_each_numbered_batch(reports, partial(_store_reports, warehouse)),
        warehouse,
        "backup_reports",
        trigger,
    )
    return read_current_rows(warehouse.changes("backup_reports")).drop("reply_id")


def stream_nas_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append the share report for each incoming export to the ``nas_report_by_file`` table, and return the table.

    Each batch overwrites its own partition, so replaying a batch after a restart is idempotent.
    """
    landing = Landing(spark, source)
    warehouse = Warehouse(spark, target)
    table = warehouse.table("nas_report_by_file")

    def write_batch(shares: DataFrame, batch_id: int) -> None:
        table.update(
            build_share_report(shares, landing.table("nas_master")),
            str(batch_id),
            replacing=[str(batch_id)],
        )

    shares = parse_share_records(
        landing.payload_stream("export_files", trigger.files_per_batch)
    )
    run_stream(
        for_each_numbered_batch(shares, write_batch), warehouse, "nas_report", trigger
    )
    return table.read()


def _store_reports(warehouse: Warehouse, batch: DataFrame, batch_no: int) -> None:
    replies = materialize(batch)
    order_cols = ["pass_no", "reply_id"]
    failed_replies = replies.filter(~is_good_report())
    valid_replies = replies.filter(is_good_report())
    warehouse.quarantine("backup_reports").update(
        failed_replies.distinct(), str(batch_no), replacing=[str(batch_no)]
    )

    latest_reports = get_latest_by_key(
        valid_replies.select("report_link", *order_cols, "body"),
        ["report_link"],
        struct(*order_cols),
    )
    rows = parse_delimited_records(latest_reports, "body").select(
        "report_link", *order_cols, *read_cells(JOB_CELLS, *_REPORT_COLUMNS)
    )
    append_changes(
        warehouse.changes("backup_reports"),
        rows,
        ["report_link"],
        batch_no,
        order_cols,
        changed=valid_replies,
    )
