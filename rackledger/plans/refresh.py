"""Full refresh: run every loader on the landing zone inputs and overwrite the ten tables."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from threading import Event
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from rackledger.errors import FaultyInputError, LoadError
from rackledger.filesystem import CommitLog, Location
from rackledger.loaders.assets import (
    DATABASES,
    application_assets,
    database_assets,
    hardware_assets,
    load_view,
    middleware_assets,
    resolve_view_with_own_table_name,
)
from rackledger.loaders.backups import JOB_TABLE_PREFIX, backup_clients, backup_jobs
from rackledger.loaders.books import lifecycle_catalog, storage_analysis
from rackledger.loaders.inventory import host_inventory, vm_inventory
from rackledger.loaders.nas import nas_report
from rackledger.loaders.san import san_report
from rackledger.plans.publishing import publish_to_database
from rackledger.scratch import scratch_scope
from rackledger.session import run_in_parallel, create_small_dataframe
from rackledger.sinks.database import Database
from rackledger.sinks.views import publish_view
from rackledger.sinks.warehouse import Table, Warehouse
from rackledger.sources.landing import Landing

log = logging.getLogger(__name__)

# Callback that publishes a table under its name after it has been overwritten.
Publisher = Callable[[str, Table], object]


@dataclass(frozen=True)
class Loader:
    """A job ``run(spark, source, target)``, the landing tables it reads and the tables it overwrites.

    It may also overwrite tables whose names are derived from the data and start with ``table_prefix``. A loader with
    a ``file_kind`` reads files of that kind from either its first input or its ``folders``.
    """

    name: str
    run: Callable[[SparkSession, str, str], Any]
    inputs: tuple[str, ...]
    tables: tuple[str, ...]
    table_prefix: str | None = None
    strict_flags: tuple[str, ...] = ("strict",)
    file_kind: str | None = None
    folders: tuple[str, ...] = ()

    def reading_from(self, drop_folder: Location) -> "Loader":
        """Return a copy that reads from ``drop_folder``, or this loader if there is no subfolder for its file kind."""
        if (
            not self.file_kind
            or not (input_dir := drop_folder / self.file_kind).exists()
        ):
            return self
        return replace(
            self,
            run=partial(self.run, files=input_dir.path),
            inputs=self.inputs[1:],
            folders=(input_dir.path,),
        )

    def strictly(self) -> "Loader":
        """Return a copy in strict mode, where a faulty or empty load never overwrites a table."""
        return replace(
            self, run=partial(self.run, **dict.fromkeys(self.strict_flags, True))
        )

    def tables_in(self, warehouse: Warehouse) -> list[str]:
        stored_tables = warehouse.contents() if self.table_prefix else {}
        prefixed_names = (
            name for name in stored_tables if name.startswith(self.table_prefix)
        )
        return list(dict.fromkeys([*self.tables, *prefixed_names]))


def _build_loader(job: Callable, *inputs: str, **options: Any) -> Loader:
    return Loader(job.__name__, job, inputs, (job.__name__,), **options)


def _view_loader(view_name: str) -> Loader:
    view = (
        DATABASES
        if view_name == DATABASES.name
        else resolve_view_with_own_table_name(view_name)
    )

    def run(
        spark: SparkSession, source: str, target: str, strict: bool = False
    ) -> DataFrame:
        return load_view(Landing(spark, source), Warehouse(spark, target), view, strict)

    return Loader(view.table, run, ("view_pages",), (view.table,))


def _build_backup_job_loader(server_lists: Sequence[str]) -> Loader:
    tables = tuple(JOB_TABLE_PREFIX + name for name in dict.fromkeys(server_lists))
    run = partial(backup_jobs, server_lists=server_lists)
    return Loader(
        backup_jobs.__name__, run, ("backup_servers", "backup_replies"), tables
    )


# Backup server lists present in every estate.
SERVER_LISTS = ("agent", "image")

LOADERS = (
    _build_loader(vm_inventory, "resource_pages", "resource_replies"),
    _build_loader(host_inventory, "resource_pages", "resource_replies"),
    _build_loader(database_assets, "view_pages"),
    replace(
        _build_loader(backup_jobs, "backup_servers", "backup_replies"),
        tables=tuple(JOB_TABLE_PREFIX + name for name in SERVER_LISTS),
        table_prefix=JOB_TABLE_PREFIX,
    ),
    _build_loader(
        nas_report,
        "export_files",
        "nas_master",
        file_kind="nas",
        strict_flags=("strict", "require_units"),
    ),
    _build_loader(san_report, "san_pages", "san_master"),
    _build_loader(backup_clients, "export_files", file_kind="clients"),
    _build_loader(lifecycle_catalog, "lifecycle_books", file_kind="lifecycle"),
    _build_loader(storage_analysis, "storage_books", file_kind="storage"),
)

# These loaders run only when selected by name.
OPTIONAL_LOADERS = tuple(
    _build_loader(job, "view_pages")
    for job in (application_assets, hardware_assets, middleware_assets)
)


class Journal:
    """Persistent log of one refresh: its attempts and the loads each attempt completed."""

    def __init__(self, warehouse: Warehouse, resume: bool):
        journal_root = warehouse.root / "journal"
        latest_id = max(map(int, journal_root.names()), default=0)
        self.folder = (
            journal_root / f"{latest_id if resume and latest_id else latest_id + 1:06d}"
        )
        self.attempt = CommitLog(self.folder / "attempts").append(
            {"started_at": time.time()}
        )

    def finished(self, loader: Loader) -> dict[str, Any] | None:
        """Return the loader's latest entry, or None if it has not completed in this refresh."""
        return self._log(loader).last()

    def record(self, loader: Loader, **metadata: Any) -> dict[str, Any]:
        entry = {"attempt": self.attempt, **metadata}
        self._log(loader).append(entry)
        return entry

    def _log(self, loader: Loader) -> CommitLog:
        return CommitLog(self.folder / f"load-{quote(loader.name, safe='')}")


def full_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loaders: Sequence[str] = (),
    resume: bool = False,
    jdbc_url: str | None = None,
    catalog_database: str | None = None,
    views: Sequence[str] = (),
    strict: bool = False,
    server_lists: Sequence[str] = (),
    drop_folder: str | None = None,
) -> DataFrame:
    """Overwrite the ten inventory tables, or those of the named loaders, and count stored and quarantined rows.

    ``resume`` continues the target's last refresh and skips its completed loads, unless their inputs have changed.
    With ``jdbc_url``, each table is also overwritten in that database. With ``catalog_database``, each table is
    published as a view in that Spark catalog database. ``views`` names additional asset views to load, and
    ``server_lists`` selects the backup server lists (default: all). In ``strict`` mode, a loader that encounters a
    broken scan or a missing or unknown unit fails and keeps its existing table, and an empty load changes nothing.
    If ``drop_folder`` has nas, clients, storage or lifecycle subfolders, their files are read instead of landed ones.
    """
    warehouse = Warehouse(spark, target)
    publishers = []
    selected_loaders = select_loaders(loaders, views, server_lists, strict)
    if drop_folder:
        selected_loaders = [
            loader.reading_from(Location(spark, drop_folder))
            for loader in selected_loaders
        ]
    if jdbc_url:
        publishers.append(
            partial(publish_to_database, Database(spark, jdbc_url), warehouse)
        )
    if catalog_database:
        publishers.append(partial(publish_view, catalog_database))
    entries = run_loaders(
        Landing(spark, source), warehouse, selected_loaders, resume, publishers
    )
    summary_rows = [
        (name, *counts) for entry in entries for name, counts in entry["rows"].items()
    ]
    return create_small_dataframe(
        spark,
        summary_rows,
        "table_name string, row_count bigint, quarantined_rows bigint",
    )


def select_loaders(
    names: Sequence[str] = (),
    views: Sequence[str] = (),
    server_lists: Sequence[str] = (),
    strict: bool = False,
) -> list[Loader]:
    """Return the named or default loaders, plus loaders for ``views`` and for only the given ``server_lists``."""
    loaders_by_name = {loader.name: loader for loader in LOADERS + OPTIONAL_LOADERS}
    if unknown_names := sorted(set(names) - set(loaders_by_name)):
        raise LoadError(
            f"unknown loaders {', '.join(unknown_names)}; choose from {', '.join(loaders_by_name)}"
        )
    if conflicts := sorted(
        view
        for view in views
        if view in loaders_by_name or view.startswith(JOB_TABLE_PREFIX)
    ):
        raise LoadError(
            f"these views would overwrite another loader's table: {', '.join(conflicts)}"
        )
    base_loaders = [
        loader for name, loader in loaders_by_name.items() if name in names
    ] or LOADERS
    extra_loaders = [
        *map(_view_loader, views),
        *([_build_backup_job_loader(server_lists)] if server_lists else []),
    ]
    selected_loaders = {
        loader.name: loader for loader in (*base_loaders, *extra_loaders)
    }.values()
    return [loader.strictly() if strict else loader for loader in selected_loaders]


def run_loaders(
    landing: Landing,
    warehouse: Warehouse,
    loaders: Sequence[Loader],
    resume: bool = False,
    publishers: Sequence[Publisher] = (),
    at_once: int = 5,
) -> list[dict[str, Any]]:
    """Call :func:`attempt_loaders` and return the journal entries. Failures are raised together at the end."""
    entries, failures = attempt_loaders(
        landing, warehouse, loaders, resume, publishers, at_once
    )
    raise_failures(failures)
    return entries


def attempt_loaders(
    landing: Landing,
    warehouse: Warehouse,
    loaders: Sequence[Loader],
    resume: bool = False,
    publishers: Sequence[Publisher] = (),
    at_once: int = 5,
) -> tuple[list[dict[str, Any]], dict[str, Exception]]:
    """Run the loaders, up to ``at_once`` in parallel, which is safe because none reads another's output.

    Returns the journal entries of the completed loaders and the errors by loader name. A failed loader keeps its
    existing tables and does not block the others. No new loader starts after an interrupt.
    """
    journal = Journal(warehouse, resume)
    failures = {}
    interrupted = Event()

    def try_run_loader(loader: Loader) -> dict[str, Any] | None:
        if interrupted.is_set():
            return None
        try:
            with scratch_scope():
                return _run_loader(loader, landing, warehouse, journal, publishers)
        except Exception as error:
            log.error(
                "%s failed: %s",
                loader.name,
                error,
                exc_info=not isinstance(error, FaultyInputError),
            )
            failures[loader.name] = error
            return None
        except BaseException:
            interrupted.set()
            raise

    entries = run_in_parallel(
        landing.spark, [partial(try_run_loader, loader) for loader in loaders], at_once
    )
    return [entry for entry in entries if entry], failures


def raise_failures(failures: Mapping[str, Exception]) -> None:
    if failures:
        causes = ExceptionGroup("failed loaders", list(failures.values()))
        raise LoadError(
            f"these loaders failed: {', '.join(sorted(failures))}"
        ) from causes


def _run_loader(
    loader: Loader,
    landing: Landing,
    warehouse: Warehouse,
    journal: Journal,
    publishers: Sequence[Publisher],
) -> dict[str, Any]:
    for name in loader.inputs:
        landing.check(name)
    fingerprints = {
        name: landing.location(name).fingerprint() for name in loader.inputs
    }
    fingerprints |= {
        path: Location(landing.spark, path).fingerprint() for path in loader.folders
    }
    entry = journal.finished(loader)
    if entry and entry["inputs"] == fingerprints:
        log.info("%s was finished by attempt %d", loader.name, entry["attempt"])
        return entry

    start_time = time.monotonic()
    loader.run(landing.spark, landing.folder.path, warehouse.root.path)
    row_counts = {}
    for name in loader.tables_in(warehouse):
        table = warehouse.table(name)
        if table.exists():
            for publish in publishers:
                publish(name, table)
        row_counts[name] = [table.row_count(), warehouse.quarantine(name).row_count()]
        log.info(
            "%s: %d rows, %d quarantined, %.1f s",
            name,
            *row_counts[name],
            time.monotonic() - start_time,
        )
    return journal.record(loader, inputs=fingerprints, rows=row_counts)
