"""Simulate a crash midway through a refresh to verify that the target's storage supports recovery."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rackledger.loaders.san import load_report
from rackledger.plans.refresh import LOADERS, run_loaders
from rackledger.session import create_small_dataframe
from rackledger.sinks.warehouse import Table, Warehouse
from rackledger.sources.landing import Landing


class _SimulatedCrash(BaseException):
    """Aborts a load as if the process were killed. Not an ``Exception`` subclass, so it bypasses error handling."""


class _CrashingTable(Table):
    """A table that crashes after writing its data files, just before committing them."""

    def _commit(self, *args) -> None:
        raise _SimulatedCrash


class _CrashingWarehouse(Warehouse):
    def table(self, name: str) -> Table:
        return _CrashingTable(super().table(name).location)


def refresh_restart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Crash a refresh while it writes ``san_report``, resume it, and return a recovery summary for each table.

    The first attempt runs the loaders sequentially, and the crash aborts the whole attempt. The second attempt shares
    no state with it except the files in ``target``.
    """
    landing = Landing(spark, source)
    warehouse = Warehouse(spark, target)
    first_attempt_loaders = [
        (
            replace(loader, run=_crash_during_san_report)
            if loader.name == "san_report"
            else loader
        )
        for loader in LOADERS
    ]
    with suppress(_SimulatedCrash):
        run_loaders(landing, warehouse, first_attempt_loaders, at_once=1)
    counts_after_crash = {
        name: warehouse.table(name).row_count()
        for loader in LOADERS
        for name in loader.tables
    }
    rows = [
        (
            name,
            entry["attempt"],
            counts_after_crash[name],
            warehouse.table(name).row_count(),
        )
        for entry in run_loaders(landing, warehouse, LOADERS, resume=True)
        for name in entry["rows"]
    ]
    schema = "table_name string, loaded_in_attempt int, rows_after_stop bigint, row_count bigint"
    return create_small_dataframe(spark, rows, schema)


def _crash_during_san_report(spark: SparkSession, source: str, target: str) -> None:
    load_report(Landing(spark, source), _CrashingWarehouse(spark, target))
