"""Audits of reports against their declared table schemas and against legacy reports."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, lit

from rackledger.functions.numbers import remaining_capacity
from rackledger.loaders.inventory import read_all_runs, read_rejected_rows
from rackledger.loaders.inventory_columns import (
    DISK_CAPACITY,
    DISK_USED,
    HOSTS,
    VMS,
    InventorySpec,
    MetricColumn,
    TextColumn,
)
from rackledger.loaders.san import count_report_rows
from rackledger.operators.columns import union_by_name
from rackledger.session import run_in_parallel
from rackledger.sinks.warehouse import Warehouse
from rackledger.sinks.writers import compute_column_widths
from rackledger.sources.landing import Landing
from rackledger.sources.resources import RESOURCE_RUN_KEYS


def declared_load_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List every value that causes a VM or host row to be rejected, across all runs.

    A value is rejected if it is too long for its column (text is never truncated) or non-numeric in a numeric column.
    The full rows are written to the quarantine tables ``vm_inventory_all_runs`` and ``host_inventory_all_runs``.
    """
    quarantine = partial(_quarantine, Landing(spark, source), Warehouse(spark, target))
    return union_by_name(
        run_in_parallel(spark, [partial(quarantine, VMS), partial(quarantine, HOSTS)])
    )


def index_column_widths(spark: SparkSession, source: str) -> DataFrame:
    """Compute the width needed to declare each text column of the host and SAN reports as a lookup key."""
    landing = Landing(spark, source)
    host_text_spec = HOSTS.only(
        *(column.name for column in HOSTS.columns if isinstance(column, TextColumn))
    )
    reports = {
        HOSTS.table: read_all_runs(landing, host_text_spec),
        "san_report": count_report_rows(landing),
    }
    return union_by_name(
        compute_column_widths(df).select(lit(name).alias("table_name"), "*")
        for name, df in reports.items()
    )


def vm_remaining_disk_legacy(spark: SparkSession, source: str) -> DataFrame:
    """Compare each VM's free disk space with the legacy calculation, which mixed TB and GB."""
    disk_metrics = (DISK_CAPACITY, DISK_USED)
    comparison_columns = (
        MetricColumn(
            "legacy_remaining_tb",
            disk_metrics,
            partial(remaining_capacity, legacy_units=True),
        ),
        MetricColumn("remaining_tb", disk_metrics, remaining_capacity),
    )
    vms = read_all_runs(
        Landing(spark, source), replace(VMS, columns=comparison_columns)
    )
    measured_vms = vms.filter("remaining_tb IS NOT NULL")
    return measured_vms.withColumn(
        "differs", expr("legacy_remaining_tb != remaining_tb")
    )


def _quarantine(
    landing: Landing, warehouse: Warehouse, inventory: InventorySpec
) -> DataFrame:
    rejected = warehouse.quarantine(f"{inventory.table}_all_runs").replace(
        read_rejected_rows(landing, inventory)
    )
    return rejected.select(
        lit(inventory.table).alias("table_name"), *RESOURCE_RUN_KEYS, inline("rejects")
    )
