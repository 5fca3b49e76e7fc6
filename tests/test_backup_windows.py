"""Tests for time-windowed extraction, using request stubs that return synthetic reports."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rackledger.errors import LoadError
from rackledger.operators.intervals import find_gaps, merge_intervals
from rackledger.plans.backup_windows import WindowStore, backup_window_extract
from rackledger.session import create_small_dataframe
from rackledger.sinks.warehouse import Table, Warehouse
from rackledger.sources.services import Service
from tests.comparing import assert_same_rows, to_sorted_tuples

# The third window includes a DST transition in the session time zone.
FIRST = datetime(2025, 3, 7, 2, 30)
DAY = timedelta(days=1)


def make_request_stub(failing_windows=()):
    def request(table, key):
        assert key["window_end"] - key["window_start"] == timedelta(days=1)
        if (key["server_name"], key["window_start"].day) in failing_windows:
            raise TimeoutError("no answer")
        jobs_csv = {
            "busy": '1,running,\n2,failed,"two\nlines"\n3,Running,',
            "idle": "",
        }.get(key["server_name"])
        return (
            (503, "try later")
            if jobs_csv is None
            else (200, f"Job ID,Status,Error\n{jobs_csv}")
        )

    return request


def find_contiguous_ranges(points):
    starts, ends = (
        sorted(
            point + offset for point in points if point + 2 * offset - 1 not in points
        )
        for offset in (0, 1)
    )
    return list(zip(starts, ends))


def test_merged_intervals_and_gaps_match_brute_force(spark):
    rng = random.Random(1)
    starts = [
        (key, start) for key in range(40) for start in rng.choices(range(60), k=key % 9)
    ]
    rows = [(key, start, start + rng.randint(1, 9)) for key, start in starts]
    points = {
        key: {
            point
            for row_key, start, end in rows
            if row_key == key
            for point in range(start, end)
        }
        for key in range(40)
    }
    intervals_df = create_small_dataframe(
        spark, rows * 2, "key bigint, start int, end int"
    )
    merged_df = merge_intervals(intervals_df, ["key"])
    assert_same_rows(
        merged_df,
        [
            (key, *interval)
            for key in points
            for interval in find_contiguous_ranges(points[key])
        ],
    )
    gaps_df = find_gaps(
        spark.range(60).selectExpr("id % 30 AS key"), intervals_df, lit(10), lit(50)
    )
    assert_same_rows(
        gaps_df,
        [
            (key, *gap)
            for key in range(30)
            for gap in find_contiguous_ranges(set(range(10, 50)) - points[key])
        ],
    )


def test_incremental_run_requests_only_new_and_failed_windows(spark, landing, target):
    for name in ("busy", "busy", "down"):
        landing.add("backup_servers", server_name=name, server_list="agent")
    backup_window_extract(
        spark,
        landing.write(),
        target,
        make_request_stub({("busy", 8)}),
        FIRST + 3.9 * DAY,
        FIRST,
    )
    landing.add("backup_servers", server_name="idle", server_list="image")
    summary_df = backup_window_extract(
        spark,
        landing.write(),
        target,
        make_request_stub({("idle", 9)}),
        FIRST + 4 * DAY,
        FIRST,
    )
    outcomes = {
        "busy": ([(1, 1, 3, 1), (2, 2, 3, 1), (1, 1, 3, 1), (1, 2, 3, 1)], 4),
        "down": ([*[(2, None, 0, 0)] * 3, (1, None, 0, 0)], 0),
        "idle": ([(1, 2, 0, 0), (1, 2, 0, 0), (1, None, 0, 0), (1, 2, 0, 0)], 2),
    }
    expected = [
        (server, FIRST + i * DAY, *outcome, FIRST + covered_days * DAY)
        for server, (windows, covered_days) in outcomes.items()
        for i, outcome in enumerate(windows)
    ]
    assert_same_rows(summary_df, expected)


def test_interrupted_run_resumes_without_lost_or_duplicate_responses(
    spark, target, monkeypatch
):
    store = WindowStore(Warehouse(spark, target), FIRST, DAY)
    original_append = Table.append
    servers_df = create_small_dataframe(
        spark, [("busy",), ("down",)], "server_name string"
    )
    service = Service(make_request_stub(), requests_per_commit=70)

    def fail_after_first_batch(table, rows):
        if table.row_count():
            raise RuntimeError("stopped by the test")
        original_append(table, rows)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "append", fail_after_first_batch)
        store.extract(service, servers_df, FIRST + 100 * DAY)
    assert 0 < store.replies.row_count() < 200
    store.extract(service, servers_df, FIRST + 100 * DAY)
    totals_df = (
        store.summary()
        .groupBy("server_name", "attempts", "answered_in")
        .agg(count("*"), F.sum("jobs"))
    )
    assert to_sorted_tuples(totals_df) == [
        ("busy", 1, 1, 100, 300),
        ("down", 1, None, 100, 0),
    ]

    store.extract(service, servers_df.limit(0), FIRST + 101 * DAY)
    assert to_sorted_tuples(store.coverage.read()) == [
        ("busy", FIRST, FIRST + 100 * DAY)
    ]


def test_rejects_out_of_order_runs_and_misaligned_windows(spark, target):
    warehouse = Warehouse(spark, target)
    servers_df = create_small_dataframe(spark, [("busy",)], "server_name string")
    store = WindowStore(warehouse, FIRST, DAY)
    store.extract(Service(make_request_stub()), servers_df, FIRST - DAY)
    assert store.summary().isEmpty()
    with pytest.raises(LoadError, match="later run"):
        store.extract(Service(make_request_stub()), servers_df, FIRST - 2 * DAY)
    with pytest.raises(LoadError, match="overlap"):
        WindowStore(warehouse, FIRST + DAY / 2, DAY).extract(
            Service(make_request_stub()), servers_df, FIRST
        )
