"""Tests that history and streaming jobs produce the same tables regardless of arrival order, batching and failures."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rackledger.catalog import jobs
from rackledger.history.backups import merge_lines
from rackledger.plans.statements import run_statement
from rackledger.scratch import get_checkpoint_dir
from rackledger.session import create_small_dataframe
from rackledger.sinks.changes import append_changes, read_current_rows
from rackledger.sinks.warehouse import Table, Warehouse
from rackledger.sources.landing import Landing
from tests.brute_force import ExpectedResults
from tests.comparing import assert_same_rows
from tests.landing_builder import NOON
from tests.odd_estate import RUN_DATES

LATE_TIMESTAMP = NOON + timedelta(days=31)

# Maps each job to its source table and the target table whose commit triggers the injected failure.
ORDER_INDEPENDENT_JOBS = {
    "stream_resource_state": ("resource_replies", "resource_state"),
    "stream_reply_pairs": ("resource_replies", "resource_attributes"),
    "stream_backup_reports": ("backup_replies", "backup_reports"),
    "stream_backup_hourly": ("backup_log", "backup_hourly"),
    "stream_backup_sessions": ("backup_log", "backup_sessions"),
    "stream_silent_servers": ("backup_log", "silent_servers"),
    "backup_history_merge": ("backup_log", "backup_history"),
}


class IncrementalLanding:
    """A landing directory where one table arrives in batches and all other tables are fully loaded."""

    def __init__(self, full_landing_path: str, table: str, folder: Path):
        self.rows = pq.read_table(Path(full_landing_path) / f"{table}.parquet")
        self.source = str(folder)
        self.folder = folder / f"{table}.parquet"
        self.folder.mkdir(parents=True)
        for table_path in Path(full_landing_path).iterdir():
            if table_path.name != self.folder.name:
                (folder / table_path.name).symlink_to(table_path)

    def shuffled_parts(self, num_batches: int) -> list[pa.Table]:
        shuffled_indices = random.Random(0).sample(
            range(len(self.rows)), len(self.rows)
        )
        return [
            self.rows.take(shuffled_indices[batch_no::num_batches])
            for batch_no in range(num_batches)
        ]

    def land(self, *batches: pa.Table) -> None:
        for batch in batches:
            pq.write_table(
                batch, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
            )


def run_with_injected_failure(
    monkeypatch, run_job, table: str, after_commit: bool
) -> None:
    original_commit = Table._commit

    def failing_commit(self, *args):
        should_fail = self.location.path.endswith(
            (f"/tables/{table}", f"/changes/{table}")
        )
        if after_commit or not should_fail:
            original_commit(self, *args)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_commit", failing_commit)
        run_job()


@pytest.fixture(scope="module")
def expected(odd_estate) -> ExpectedResults:
    return ExpectedResults(odd_estate)


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_JOBS)
def test_out_of_order_batches_and_failures_do_not_affect_results(
    spark, job, odd_estate, expected, tmp_path, target, monkeypatch
):
    source_table, target_table = ORDER_INDEPENDENT_JOBS[job]
    incremental_landing = IncrementalLanding(
        odd_estate, source_table, tmp_path / "landing"
    )

    def run_job():
        return jobs()[job](spark, incremental_landing.source, target)

    first_batch, second_batch = incremental_landing.shuffled_parts(2)
    incremental_landing.land(first_batch)
    run_with_injected_failure(monkeypatch, run_job, target_table, after_commit=True)
    run_job()
    incremental_landing.land(second_batch)
    run_with_injected_failure(monkeypatch, run_job, target_table, after_commit=False)
    assert_same_rows(run_job(), expected.of(job))

    warehouse = Warehouse(spark, target)
    if job == "stream_reply_pairs":
        assert_same_rows(
            run_statement(warehouse, f"TABLE {target_table}", {}),
            expected.of("resource_attributes"),
        )
    if job == "stream_backup_reports":
        failed_reply_ids = [
            (reply["reply_id"],)
            for reply in expected.rows(source_table)
            if reply["body"] == "busy"
        ]
        assert_same_rows(
            warehouse.quarantine(target_table).read().select("reply_id"),
            failed_reply_ids,
        )


@pytest.mark.parametrize(
    ("job", "order"),
    [("vm_history", (0, 1, 2, 3)), ("vm_current_upsert", (3, 1, 0, 2))],
)
def test_each_run_is_merged_exactly_once(
    spark, job, order, odd_estate, expected, tmp_path, target, monkeypatch
):
    incremental_landing = IncrementalLanding(
        odd_estate, "resource_pages", tmp_path / "landing"
    )
    run_batches = [
        incremental_landing.rows.filter(
            [
                run_date.as_py() == RUN_DATES[i]
                for run_date in incremental_landing.rows["run_date"]
            ]
        )
        for i in order
    ]
    target_table = job.removesuffix("_upsert")

    def run_job():
        return jobs()[job](spark, incremental_landing.source, target)

    incremental_landing.land(*run_batches[:2])
    run_with_injected_failure(monkeypatch, run_job, target_table, after_commit=True)
    incremental_landing.land(*run_batches[2:])
    run_job()
    assert_same_rows(run_job(), expected.of(job))
    assert Warehouse(spark, target).table(target_table).version() == len(RUN_DATES)


@pytest.mark.parametrize("job", ["vm_history", "vm_current_upsert"])
def test_merging_late_retries_sites_and_runs_matches_full_refresh(
    spark, job, landing, target
):
    def add_run(day: int, host: str) -> None:
        landing.listing("VirtualMachine", ["a", "b"], run_date=date(2025, 3, day))
        landing.properties(
            "a",
            {"config|name": "a", "summary|parentHost": host},
            run_date=date(2025, 3, day),
        )

    def merge_and_verify() -> None:
        source = landing.write()
        assert_same_rows(
            jobs()[job](spark, source, target), ExpectedResults(source).of(job)
        )

    add_run(7, "h1")
    add_run(9, "h1")
    merge_and_verify()
    landing.properties("b", {"config|name": "retried"})
    merge_and_verify()
    assert Warehouse(spark, target).table(job.removesuffix("_upsert")).version() == 4
    landing.listing("VirtualMachine", ["c"], site_id=2)
    landing.properties("c", {"config|name": "of a late site"})
    add_run(8, "h2")
    merge_and_verify()


def add_landing_record(landing, job: str) -> None:
    if job in ("stream_resource_state", "stream_reply_pairs"):
        landing.properties("vm7", {"config|name": "retried"})
    elif job == "stream_backup_reports":
        landing.backup_reply("report", "link7", "Server\nagain", pass_no=2)
    else:
        landing.job(
            70,
            "failed",
            client_name="c0",
            started_at=NOON + timedelta(days=7, minutes=30),
            reported_at=LATE_TIMESTAMP,
        )


@pytest.mark.parametrize(
    "job",
    sorted(
        ORDER_INDEPENDENT_JOBS.keys()
        - {"stream_backup_hourly", "stream_silent_servers"}
    ),
)
def test_single_row_batch_reads_and_rewrites_few_rows(
    spark, job, landing, target, monkeypatch
):
    for i in range(300):
        event_time = NOON + timedelta(days=i // 10)
        landing.properties(f"vm{i}", {"config|name": "first"})
        landing.backup_reply("report", f"link{i}", "Server\nfirst")
        landing.job(
            i, client_name=f"c{i % 10}", started_at=event_time, reported_at=event_time
        )
    jobs()[job](spark, landing.write(), target)
    areas = ("tables", "changes", "state")
    tables = [
        table
        for area in areas
        for table in Warehouse(spark, target).contents(area).values()
    ]
    versions = [table.version() for table in tables]
    initial_scratch_dirs = set(Path(get_checkpoint_dir(spark)).glob("*/rows-*"))
    add_landing_record(landing, job)
    source = landing.write()
    read_dfs = []
    original_read = Table.read

    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "read",
            lambda *args, **kwargs: read_dfs.append(original_read(*args, **kwargs))
            or read_dfs[-1],
        )
        if job == "backup_history_merge":
            new_line_df = (
                Landing(spark, source)
                .table("backup_log")
                .filter("job_status = 'failed'")
            )
            merge_lines(Warehouse(spark, target), new_line_df)
            result_df = Warehouse(spark, target).table("backup_history").read()
        else:
            result_df = jobs()[job](spark, source, target)
    assert_same_rows(result_df, ExpectedResults(source).of(job))
    assert all(df.count() <= 35 for df in read_dfs[:-1])
    assert (
        max(
            table.read(added_after=version).count()
            for table, version in zip(tables, versions)
        )
        <= 35
    )
    assert set(Path(get_checkpoint_dir(spark)).glob("*/rows-*")) == initial_scratch_dirs


@pytest.mark.parametrize(
    "job", ["stream_resource_state", "stream_reply_pairs", "stream_backup_reports"]
)
def test_sparse_update_writes_only_changed_rows(spark, job, landing, target):
    def add_batch_and_run(ids: range, name: str):
        for i in ids:
            landing.properties(f"vm{i}", {"config|name": name})
            landing.backup_reply("report", f"link{i}", f"Server\n{name}")
        return jobs()[job](spark, landing.write(), target)

    add_batch_and_run(range(20_000), "first")
    versions = {
        changelog: changelog.version()
        for changelog in Warehouse(spark, target).contents("changes").values()
    }
    assert add_batch_and_run(range(0, 20_000, 100), "second").count() == 20_000
    assert {
        changelog.read(added_after=version).filter("is_row").count()
        for changelog, version in versions.items()
    } == {200}


def test_changelog_compaction_preserves_current_rows_and_tombstones(
    spark, target, monkeypatch
):
    monkeypatch.setattr("rackledger.sinks.changes.BATCHES_PER_FOLD", 2)
    changelog = Warehouse(spark, target).changes("things")
    batches = [
        ("a", 1, "old"),
        ("a", 3, None),
        ("b", 1, "kept"),
        ("a", 2, "late"),
        ("a", 2, "late"),
    ]
    for batch_no, change in zip([0, 1, 2, 3, 3], batches):
        changes_df = create_small_dataframe(
            spark, [change], "key string, edition int, value string"
        )
        append_changes(
            changelog, changes_df.dropna(), ["key"], batch_no, ["edition"], changes_df
        )
    assert_same_rows(read_current_rows(changelog), [("b", 1, "kept")])
    assert changelog.partitions() == {"folded", "3"}
