"""Current state and configuration history of virtual machines, merged incrementally by run.

Each commit records the merged runs and their input fingerprints along with the data, so merges are idempotent and an
interrupted job resumes at the next run. If late data (retries or additional sites) arrives for an already merged run,
that run and all subsequent runs are replayed. To allow this rollback, the rows a run may change are first snapshotted
to a state table. Retain a run's inputs for as long as late data may arrive.
"""

from collections.abc import Iterator
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    lag,
    lead,
    lit,
)

from rackledger.errors import LoadError
from rackledger.loaders.inventory import (
    read_all_runs,
    collect_run_dates,
    read_runs_for_dates,
)
from rackledger.loaders.inventory_columns import VMS
from rackledger.operators.columns import union_by_name
from rackledger.scratch import materialize, release
from rackledger.sinks.warehouse import Table, Warehouse
from rackledger.sources.landing import Landing
from rackledger.sources.resources import RESOURCE_RUN_KEYS

CURRENT_VALUE_COLUMNS = ("vm_name", "power_state", "app_id", "current_host", "memory")
VERSIONED_COLUMNS = ("power_state", "app_id", "current_host", "virtual_cpu", "memory")

# Partition holding the rows that a later run may update.
_OPEN = "open"


class _MergedRun(NamedTuple):
    """A run that has been merged into a table."""

    day: str
    fingerprint: Any


def vm_current_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert one row per virtual machine ever listed into ``vm_current``, and return the table.

    Each column keeps its latest non-null value, so a failed fetch loses no data. Machines missing from the latest
    run are retained and marked inactive.
    """
    landing = Landing(spark, source)
    warehouse = Warehouse(spark, target)
    table = warehouse.table("vm_current")
    snapshots = warehouse.state("vm_current_before_run")
    for runs, vms_df in _unmerged_runs(
        landing, table, snapshots, CURRENT_VALUE_COLUMNS, in_order=False
    ):
        _merge_current(table, vms_df, runs)
    return table.read().drop(*(f"{name}_run" for name in CURRENT_VALUE_COLUMNS))


def vm_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge virtual machine configurations into the SCD Type 2 table ``vm_history``, and return the table."""
    landing = Landing(spark, source)
    warehouse = Warehouse(spark, target)
    table = warehouse.table("vm_history")
    snapshots = warehouse.state("vm_history_before_run")
    for runs, vms_df in _unmerged_runs(
        landing, table, snapshots, ("vm_name", *VERSIONED_COLUMNS), in_order=True
    ):
        _merge_history(table, vms_df, runs)
    return table.read()


def vm_run_changes(spark: SparkSession, source: str) -> DataFrame:
    """List the virtual machines that were added, removed or moved to another host between consecutive runs."""
    vms_df = materialize(
        read_all_runs(Landing(spark, source), VMS.only("current_host"))
    )
    dates = collect_run_dates(vms_df)
    date_array = lit(dates).cast("array<date>")
    next_run = get(date_array, array_position(date_array, col("run_date")).cast("int"))
    previous_df = vms_df.withColumn("run_date", next_run).selectExpr(
        *RESOURCE_RUN_KEYS, "struct(current_host) AS old"
    )
    current_df = vms_df.selectExpr(*RESOURCE_RUN_KEYS, "struct(current_host) AS new")
    changes_df = previous_df.join(
        current_df, list(RESOURCE_RUN_KEYS), "full"
    ).selectExpr(
        *RESOURCE_RUN_KEYS,
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                WHEN old.current_host != new.current_host THEN 'moved' END AS change""",
        "old.current_host AS old_host",
        "new.current_host AS new_host",
    )
    return changes_df.filter(
        col("change").isNotNull() & col("run_date").isin(dates[1:])
    )


def _merge_current(table: Table, vms_df: DataFrame, runs: list[_MergedRun]) -> None:
    """Upsert the deduplicated machines from the last run in ``runs``. Runs may be merged in any order."""
    df = vms_df.selectExpr(
        "resource_id",
        "run_date AS first_seen",
        "run_date AS last_seen",
        "1L AS runs_seen",
        *CURRENT_VALUE_COLUMNS,
        *(
            f"if({name} IS NULL, NULL, run_date) AS {name}_run"
            for name in CURRENT_VALUE_COLUMNS
        ),
    )
    if table.exists():
        df = table.read().drop("active").unionByName(df)
    merged_df = df.groupBy("resource_id").agg(
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
        expr("sum(runs_seen) AS runs_seen"),
        (
            F.max("last_seen")
            == lit(max((run.day for run in runs), default=None)).cast("date")
        ).alias("active"),
        *(
            expr(f"max_by({name}, {name}_run) AS {name}")
            for name in CURRENT_VALUE_COLUMNS
        ),
        *(expr(f"max({name}_run) AS {name}_run") for name in CURRENT_VALUE_COLUMNS),
    )
    table.update(merged_df, _OPEN, table.partitions(), {"runs": runs})


def _merge_history(table: Table, vms_df: DataFrame, runs: list[_MergedRun]) -> None:
    """Extend, close and insert SCD Type 2 versions for the deduplicated machines from the last run in ``runs``.

    Closed versions are not read. Rows with a null ``vm_name`` are failed fetches and are ignored. Runs must be
    merged in chronological order.
    """
    df = vms_df.filter("vm_name IS NOT NULL").selectExpr(
        "resource_id",
        "int(NULL) AS version_no",
        "run_date AS valid_from",
        "1L AS runs_seen",
        *VERSIONED_COLUMNS,
    )
    if table.exists():
        df = table.read([_OPEN]).drop("valid_to").unionByName(df)
    # An unchanged machine is grouped with its open version. The aggregation and the window share one shuffle.
    versions_df = (
        df.repartition("resource_id")
        .groupBy("resource_id", *VERSIONED_COLUMNS)
        .agg(
            F.max("version_no").alias("version_no"),
            F.min("valid_from").alias("valid_from"),
            F.sum("runs_seen").alias("runs_seen"),
        )
    )
    version_window = Window.partitionBy("resource_id").orderBy("valid_from")
    numbered_df = versions_df.select(
        "resource_id",
        coalesce("version_no", lag("version_no", 1, 0).over(version_window) + 1).alias(
            "version_no"
        ),
        "valid_from",
        lead("valid_from").over(version_window).alias("valid_to"),
        "runs_seen",
        *VERSIONED_COLUMNS,
    )
    partition = coalesce(col("valid_to").cast("string"), lit(_OPEN))
    table.update(numbered_df, partition, [_OPEN], {"runs": runs})


def _unmerged_runs(
    landing: Landing,
    table: Table,
    snapshots: Table,
    columns: tuple[str, ...],
    in_order: bool,
) -> Iterator[tuple[list[_MergedRun], DataFrame]]:
    """For each unmerged run in date order, yield the run list to commit and the run's machines.

    All pending runs are decoded in one pass. If no run has ever listed a machine, yield an empty DataFrame so that
    the table is still created.
    """
    fingerprints = _compute_run_fingerprints(landing)
    runs = _roll_back_stale_merges(table, snapshots, fingerprints, in_order)
    pending_days = sorted(fingerprints.keys() - {run.day for run in runs})
    decoded_df = read_runs_for_dates(
        landing, VMS.only(*columns), list(map(date.fromisoformat, pending_days))
    )
    vms_df = materialize(decoded_df.sortWithinPartitions("run_date"))
    for run_date in collect_run_dates(vms_df):
        day = run_date.isoformat()
        if runs:
            snapshots.update(table.read([_OPEN]), day, replacing=[day])
        runs = [*runs, _MergedRun(day, fingerprints[day])]
        yield runs, vms_df.filter(col("run_date") == run_date)
    if not table.exists():
        yield runs, vms_df
    release(vms_df)


def _compute_run_fingerprints(landing: Landing) -> dict[str, Any]:
    """Return a fingerprint for each run that lists machines. It changes whenever a page or reply lands for the run."""
    pages_df = landing.table("resource_pages").filter(
        col("resource_kind") == VMS.resource_kind
    )
    replies_df = union_by_name(
        [pages_df.withColumn("is_page", lit(True)), landing.table("resource_replies")]
    )
    checksum = expr("array(count(*), sum(bigint(hash(reply_id, is_page))))")
    runs_df = (
        replies_df.groupBy("run_date")
        .agg(checksum, count("is_page").alias("pages"))
        .filter("pages > 0")
    )
    return {
        day.isoformat(): fingerprint
        for day, fingerprint, _ in runs_df.dropna().collect()
    }


def _roll_back_stale_merges(
    table: Table, snapshots: Table, fingerprints: dict[str, Any], in_order: bool
) -> list[_MergedRun]:
    """Roll back the first stale merge and all subsequent merges, and return the remaining runs.

    A merge is stale if its input fingerprint changed or, when ``in_order`` is set, an earlier run is still unmerged.
    """
    runs = [_MergedRun(*run) for run in table.notes().get("runs", [])]
    first_pending = min(fingerprints.keys() - {run.day for run in runs}, default=None)
    for i, run in enumerate(runs):
        if (
            fingerprints.get(run.day, run.fingerprint) != run.fingerprint
            or in_order
            and first_pending
            and first_pending < run.day
        ):
            if missing_days := [
                stale_run.day
                for stale_run in runs[i:]
                if stale_run.day not in fingerprints
            ]:
                raise LoadError(
                    f"late input needs the run of {missing_days[0]} merged again, but that is no longer landed"
                )
            if i:
                stale_partitions = [_OPEN, *(stale_run.day for stale_run in runs[i:])]
                table.update(
                    snapshots.read([run.day]),
                    _OPEN,
                    stale_partitions,
                    {"runs": runs[:i]},
                )
            else:
                table.drop()
            return runs[:i]
    return runs
