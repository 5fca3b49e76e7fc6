"""Guarded refresh for unattended runs, where a source outage must never overwrite a valid table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rackledger.errors import FaultyInputError
from rackledger.loaders.assets import list_landed_views
from rackledger.loaders.backups import landed_server_lists
from rackledger.plans.refresh import (
    SERVER_LISTS,
    Loader,
    attempt_loaders,
    select_loaders,
    raise_failures,
)
from rackledger.session import create_small_dataframe
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing


def guarded_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    views: Sequence[str] = (),
    server_lists: Sequence[str] = (),
    lenient: bool = False,
) -> DataFrame:
    """Refresh the tables, reject faulty or empty loads, and return the outcome for each table.

    Loads the default tables plus the given ``views`` and ``server_lists``, which default to all in the landing zone.
    Set ``lenient`` to also accept faulty and empty loads, e.g. for the initial load into an empty target.
    """
    landing = Landing(spark, source)
    return run_guarded_loaders(
        landing,
        Warehouse(spark, target),
        build_estate_loaders(landing, views, server_lists, not lenient),
    )


def build_estate_loaders(
    landing: Landing,
    views: Sequence[str] = (),
    server_lists: Sequence[str] = (),
    strict: bool = True,
) -> list[Loader]:
    """Return the default loaders plus those for the given views and server lists (default: all in the landing zone)."""
    server_lists = server_lists or [*SERVER_LISTS, *landed_server_lists(landing)]
    return select_loaders(
        views=views or list_landed_views(landing),
        server_lists=server_lists,
        strict=strict,
    )


def run_guarded_loaders(
    landing: Landing, warehouse: Warehouse, loaders: Sequence[Loader]
) -> DataFrame:
    """Run the loaders and return each table's ``faults``, ``outcome`` and current ``row_count``.

    Faults are broken scans and file shares with a missing or unknown unit. The outcome is ``faulty`` if there are any,
    ``empty`` if the load had no rows to write, and ``replaced`` otherwise. Faulty and empty loads are recorded in the
    ``refused_loads`` finding and do not raise. Any other failure is raised after all loaders have run and the rejected
    loads have been reported.
    """
    previous_versions = {
        name: warehouse.table(name).version()
        for loader in loaders
        for name in loader.tables
    }
    _, errors = attempt_loaders(landing, warehouse, loaders)
    failures = {
        name: error
        for name, error in errors.items()
        if not isinstance(error, FaultyInputError)
    }

    def build_outcome_row(loader: Loader, name: str) -> tuple[str, int, str, int]:
        table = warehouse.table(name)
        fault_count = errors[loader.name].faults if loader.name in errors else 0
        write_status = (
            "replaced" if table.version() > previous_versions[name] else "empty"
        )
        return (
            name,
            fault_count,
            "faulty" if fault_count else write_status,
            table.row_count(),
        )

    rows = [
        build_outcome_row(loader, name)
        for loader in loaders
        if loader.name not in failures
        for name in loader.tables
    ]
    outcomes_df = create_small_dataframe(
        landing.spark,
        rows,
        "table_name string, faults bigint, outcome string, row_count bigint",
    )
    warehouse.report("refused_loads", outcomes_df.filter("outcome != 'replaced'"))
    raise_failures(failures)
    return outcomes_df
