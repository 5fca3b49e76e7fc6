"""Loaders for SAN block storage, which one service reports by storage group and another by server."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from rackledger.functions.numbers import BYTES_PER_TB, scale_units
from rackledger.loaders.scan_check import validate_scans
from rackledger.operators.columns import drop_columns, project_columns
from rackledger.operators.joins import lookup_join, count_reconciled_rows
from rackledger.operators.rows import repeat_rows
from rackledger.scratch import materialize
from rackledger.session import run_in_parallel
from rackledger.sinks.warehouse import Warehouse
from rackledger.sinks.writers import write_keyed
from rackledger.sources.landing import Landing
from rackledger.sources.scans import SAN_PAGING, Scans

SAN_COLUMNS = (
    "storage_group_name",
    "server_name",
    "system_display_name",
    "app_id",
    "application_name",
    "total_size_tb",
    "used_tb",
)
SAN_LOOKUP_KEY = "system_display_name"


@dataclass(frozen=True)
class SanView:
    """Configuration for a SAN view: its endpoint, master sheet join key and size fields."""

    endpoint: str
    key: str
    total_field: str
    used_field: str


GROUP_VIEW = SanView("groups", "storage_group_name", "total_size", "allocated_size")
SERVER_VIEW = SanView(
    "hosts", "server_name", "san_capacity_bytes", "used_san_capacity_bytes"
)


def san_groups(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Report storage group sizes in TB, with their servers and applications from the master sheet."""
    return _snapshot_view(
        Landing(spark, source), Warehouse(spark, target), GROUP_VIEW, strict
    )


def san_hosts(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Report each server's block storage in TB, with its groups and applications from the master sheet."""
    return _snapshot_view(
        Landing(spark, source), Warehouse(spark, target), SERVER_VIEW, strict
    )


def san_report(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Reconcile the group and server views and write the block storage report, keyed by display name."""
    return load_report(
        Landing(spark, source), Warehouse(spark, target, guarded=strict), strict
    )


def load_report(
    landing: Landing, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Snapshot both views and their reconciliation, then overwrite the table, reusing the same duplicate counts."""
    if strict:
        scans = Scans.read(
            landing, SAN_PAGING, GROUP_VIEW.endpoint, SERVER_VIEW.endpoint
        )
        validate_scans(scans, warehouse, "san_report", strict)
    view_loaders = [
        partial(_snapshot_view, landing, warehouse, side, strict=False)
        for side in (GROUP_VIEW, SERVER_VIEW)
    ]
    counts = materialize(
        count_reconciled_rows(*run_in_parallel(landing.spark, view_loaders), "copies")
    )
    warehouse.snapshot("san_report").replace(repeat_rows(counts, "copies"))
    return write_keyed(
        warehouse.table("san_report"), counts, SAN_LOOKUP_KEY, copies="copies"
    )


def parse_storage_records(scans: Scans, side: SanView) -> DataFrame:
    """Parse each record into its name (in the ``side.key`` column), ``total_bytes`` and ``used_bytes``."""
    fields = from_json(
        "record", f"name string, {side.total_field} double, {side.used_field} double"
    )
    parsed = scans.records().select(fields.alias("fields")).select("fields.*")
    return parsed.toDF(side.key, "total_bytes", "used_bytes")


def read_storage_records(landing: Landing, side: SanView) -> DataFrame:
    """Read a view's scans from the landing zone and parse them with :func:`parse_storage_records`."""
    return parse_storage_records(Scans.read(landing, SAN_PAGING, side.endpoint), side)


def build_view_report(
    records: DataFrame, master: DataFrame, side: SanView
) -> DataFrame:
    """Join each record to all master rows with the same name. The master sheet's sizes are stale and ignored."""
    sizes_tb = records.select(
        side.key,
        scale_units(col("total_bytes"), BYTES_PER_TB).alias("total_size_tb"),
        scale_units(col("used_bytes"), BYTES_PER_TB).alias("used_tb"),
    )
    joined = lookup_join(
        sizes_tb, drop_columns(master, ["total_size_tb", "used_tb"]), side.key
    )
    return project_columns(joined, SAN_COLUMNS)


def count_report_rows(landing: Landing) -> DataFrame:
    """Return the distinct rows of :func:`san_report` with their counts in ``copies``, without writing anything."""
    by_group, by_server = (
        build_view_report(
            read_storage_records(landing, side), landing.table("san_master"), side
        )
        for side in (GROUP_VIEW, SERVER_VIEW)
    )
    return count_reconciled_rows(by_group, by_server, "copies")


def _snapshot_view(
    landing: Landing, warehouse: Warehouse, side: SanView, strict: bool
) -> DataFrame:
    name = f"san_{side.endpoint}"
    scans = validate_scans(
        Scans.read(landing, SAN_PAGING, side.endpoint), warehouse, name, strict
    )
    report_df = build_view_report(
        parse_storage_records(scans, side), landing.table("san_master"), side
    )
    return warehouse.snapshot(name).replace(report_df)
