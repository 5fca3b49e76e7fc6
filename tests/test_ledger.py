"""Tests for the ledger's exactly-once processing of backup log lines and its directory compaction."""

from datetime import datetime

from rackledger.session import create_small_dataframe
from rackledger.sinks.merging import get_unapplied_lines
from rackledger.sinks.warehouse import Warehouse

LINES_SCHEMA = "job_id bigint, reported_at timestamp_ntz"
REPORTED_AT = datetime(2025, 3, 9, 6)


def test_compaction_does_not_duplicate_or_drop_lines_of_failed_batch(spark, target):
    warehouse = Warehouse(spark, target)
    ledger = warehouse.state("lines")
    table = warehouse.table("jobs")
    uncommitted_job_id, job_ids_per_batch = 2, []
    for job_id in range(6):
        batch_df = create_small_dataframe(
            spark, [(0, REPORTED_AT), (job_id, REPORTED_AT)], LINES_SCHEMA
        )
        # The failed batch defers compaction to the next batch, so compaction runs while lines are still unapplied.
        unapplied_df, commit_metadata = get_unapplied_lines(
            ledger,
            table,
            batch_df,
            [],
            folders_per_day=9 if job_id == uncommitted_job_id else 1,
        )
        job_ids_per_batch.append(sorted(line.job_id for line in unapplied_df.collect()))
        if job_id != uncommitted_job_id:
            table.replace(unapplied_df, commit_metadata)
    assert job_ids_per_batch == [[0], [1], [2], [2, 3], [4], [5]]
    assert sorted(line.job_id for line in ledger.read().collect()) == list(range(6))
    assert len(ledger.folders()) == 2
