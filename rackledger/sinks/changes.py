"""Merge-on-read changelog tables for streaming jobs, where a batch's write cost scales with its changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from rackledger.operators.joins import join_summary
from rackledger.sinks.warehouse import Table

# Compact the changelog after this many batches, keeping only the latest entries for each key.
BATCHES_PER_FOLD = 256

_COMPACTED = "folded"


def append_changes(
    changelog: Table,
    df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    order_by: Sequence[str] = (),
    changed: DataFrame | None = None,
) -> None:
    """Append the full set of current rows for each changed key. A replayed batch overwrites its earlier write.

    New rows supersede earlier rows with the same key, unless those have greater ``order_by`` values. If a key can
    lose all its rows, pass the key and ordering columns in ``changed`` so that tombstones are written.
    """
    partition = str(batch_id)
    if (
        len(prior_partitions := changelog.partitions() - {partition})
        >= BATCHES_PER_FOLD
    ):
        changelog.update(
            _filter_latest_entries(changelog.read(prior_partitions), keys),
            _COMPACTED,
            replacing=prior_partitions,
        )
    entries = df.withColumn("is_row", lit(True))
    if changed is not None:
        entries = entries.unionByName(
            changed.select(*keys, *order_by), allowMissingColumns=True
        )
    version = struct(*order_by, lit(batch_id).cast("bigint").alias("batch_no"))
    changelog.update(
        entries.withColumn("version", version),
        partition,
        replacing=[partition],
        notes={"keys": list(keys)},
    )


def read_current_rows(changelog: Table) -> DataFrame:
    """Return the latest rows for each key in a changelog written by :func:`append_changes`."""
    return (
        _filter_latest_entries(changelog.read(), changelog.notes()["keys"])
        .filter("is_row")
        .drop("is_row", "version")
    )


def _filter_latest_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_versions = entries.groupBy(*keys).agg(F.max("version").alias("version"))
    return join_summary(
        entries, latest_versions, latest_versions.columns, "left_semi", match_nulls=True
    )
