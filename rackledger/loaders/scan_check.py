"""Scan completeness validation, the first step of every loader that reads a paginated source."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rackledger.errors import IncompleteScanError
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.scans import Scans


def validate_scans(
    scans: Scans, warehouse: Warehouse, report_name: str, strict: bool = False
) -> Scans:
    """Materialize the parsed scans and report incomplete ones. In ``strict`` mode, an incomplete scan fails the load.

    For sources with daily runs, only the latest run can fail the load, since earlier runs are not written to the table.
    """
    scans = scans.materialized()
    if (
        warehouse.report(f"{report_name}_broken_scans", scans.broken())
        and strict
        and (broken_count := _count_current_broken_scans(scans))
    ):
        raise IncompleteScanError(
            f"{broken_count} scans for {report_name} broke off before their last page",
            broken_count,
        )
    return scans


def _count_current_broken_scans(scans: Scans) -> int:
    broken_scans = scans.broken()
    if "run_date" in scans.paging.keys:
        broken_scans = broken_scans.filter(
            col("run_date") == scans.extents.agg(F.max("run_date")).first()[0]
        )
    return broken_scans.count()
