"""Incremental merges into partitioned tables. Only affected partitions are read and rewritten."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, to_date

from rackledger.scratch import materialize, materialize_with
from rackledger.sinks.warehouse import Table

# Each batch adds a folder to every daily ledger partition it writes to. Partitions above this limit are compacted.
FOLDERS_PER_DAY = 16

_LOG_LINE_KEYS = ["job_id", "reported_at"]


def collect_partition_names(df: DataFrame, partition: Column) -> list[str]:
    """Return the distinct partition names for the rows in ``df``, sorted."""
    return sorted(df.agg(collect_set(partition.cast("string"))).first()[0])


def upsert(
    table: Table,
    changes: DataFrame,
    partition: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
    notes: Mapping[str, Any] | None = None,
    key: str | None = None,
) -> None:
    """Union ``changes`` with the existing rows in their partitions, apply ``merge_fn`` and write the result.

    If an existing row's partition can't be derived from its change, pass an integer ``key`` column to look it up by.
    The key range of the changes is pushed down to the Parquet scan, which skips files outside that range.
    """
    affected_partitions = []
    if table.exists():
        changes = materialize(changes)
        affected_df = (
            changes.unionByName(_read_matching_rows(table, changes, key))
            if key
            else changes
        )
        affected_partitions = collect_partition_names(affected_df, partition)
        changes = table.read(affected_partitions).unionByName(changes)
    table.update(merge_fn(changes), partition, affected_partitions, notes)


def get_unapplied_lines(
    ledger: Table,
    table: Table,
    lines: DataFrame,
    columns: Sequence[str],
    folders_per_day: int = FOLDERS_PER_DAY,
) -> tuple[DataFrame, dict[str, int]]:
    """Return the backup log lines not yet applied to ``table``, and the notes to include in its next commit.

    Each distinct line is applied exactly once, even with duplicate or late-arriving data. New lines are first
    deduplicated against their report dates' partitions in ``ledger`` and appended to it. If the job stops between
    the ledger and table commits, the same lines are returned again. Fragmented daily partitions are compacted.
    """
    report_day = to_date("reported_at")
    applied_version = table.notes().get("ledger_version", 0)
    if fragmented_days := [
        day for day, count in ledger.folder_counts().items() if count > folders_per_day
    ]:
        ledger.update(
            ledger.read(fragmented_days), report_day, replacing=fragmented_days
        )
    new_lines = lines.select(*_LOG_LINE_KEYS, *columns).distinct()
    if ledger.exists():
        new_lines, days = materialize_with(
            new_lines, collect_set(report_day.cast("string"))
        )
        new_lines = new_lines.join(ledger.read(days), _LOG_LINE_KEYS, "left_anti")
    ledger.update(
        new_lines.withColumn("added_in", lit(ledger.version() + 1).cast("bigint")),
        report_day,
    )
    unapplied_lines = ledger.read(
        added_after=applied_version, where=col("added_in") > applied_version
    )
    return unapplied_lines.drop("added_in"), {"ledger_version": ledger.version()}


def _read_matching_rows(table: Table, changes: DataFrame, key: str) -> DataFrame:
    in_range = col(key).between(*changes.agg(F.min(key), F.max(key)).first())
    return table.read(where=in_range).join(
        changes.select(key).distinct(), key, "left_semi"
    )
