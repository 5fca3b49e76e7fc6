"""Tests for reading paginated services as tables, using stub request functions that generate pages."""

import itertools
import json
import time

import pytest

from rackledger.plans.live_tables import read_service_table
from rackledger.session import create_small_dataframe
from rackledger.sources.paged_source import PAGE_COUNT_CHECK_THRESHOLD, register_service
from rackledger.sources.scans import SAN_PAGING, VIEW_PAGING
from rackledger.sources.services import Service
from tests.comparing import assert_same_rows, to_sorted_tuples


def make_view_listings(spark, *listings):
    return create_small_dataframe(spark, listings, "site_id bigint, view_name string")


def make_recording_service(log_path, max_in_flight=40, seconds=0.0):
    """Return a stub service that logs every request.

    Each site returns `site_id` pages of data, then an empty page, then a few non-empty pages past the end.
    """

    def request(table, key):
        start_time, page_no = time.time(), key["page_no"]
        time.sleep(seconds)
        with open(log_path, "a") as file:
            file.write(
                json.dumps(
                    [key["site_id"], key["view_name"], page_no, start_time, time.time()]
                )
                + "\n"
            )
        if key["view_name"] == "failing" and page_no == 5:
            raise TimeoutError("no answer")
        if page_no > key["site_id"] + 3:
            return 404, None
        return 200, json.dumps({"data": [page_no, -1] * (page_no != key["site_id"])})

    return Service(request, max_in_flight)


def read_logged_calls(log_path) -> list[list]:
    lines = log_path.read_text().splitlines() if log_path.exists() else []
    log_path.write_text("")
    return list(map(json.loads, lines))


@pytest.mark.parametrize("max_in_flight", [1, 3, 40])
def test_scans_stop_at_last_page_or_first_failure_at_any_concurrency(
    spark, tmp_path, max_in_flight
):
    page_counts = {
        (0, "v"): 0,
        (1, "v"): 1,
        (70, "v"): 70,
        (3, "failing"): 3,
        (70, "failing"): 5,
        (9, "catalog"): 1,
    }
    service = make_recording_service(tmp_path / "log", max_in_flight)
    expected = [
        (*listing, page_no, record_no, str(record), listing != (70, "failing"))
        for listing, page_count in page_counts.items()
        for page_no in range(page_count)
        for record_no, record in enumerate([page_no, -1])
    ]
    assert_same_rows(
        read_service_table(
            service, VIEW_PAGING, make_view_listings(spark, *page_counts, *page_counts)
        ),
        expected,
    )
    requested_pages = [tuple(call[:3]) for call in read_logged_calls(tmp_path / "log")]
    assert len(requested_pages) == len(set(requested_pages))


def test_filter_pushdown_skips_requests_for_excluded_listings(spark, tmp_path):
    log_path = tmp_path / "log"
    listings = set(itertools.product([1, 2, 3], ["view_a", "view_b", "catalog"]))
    service_df = read_service_table(
        make_recording_service(log_path),
        VIEW_PAGING,
        make_view_listings(spark, *listings),
    )
    assert read_logged_calls(log_path) == []
    for df, expected_listings in [
        (
            service_df.filter("site_id = 2 AND view_name != 'catalog'"),
            {(2, "view_a"), (2, "view_b")},
        ),
        (
            service_df.filter(
                "site_id NOT IN (1, 2) AND view_name LIKE '%b' AND record_no = 0"
            ),
            {(3, "view_b")},
        ),
        (service_df.filter("site_id > 7"), set()),
        (service_df, listings),
    ]:
        assert (
            set(to_sorted_tuples(df.select("site_id", "view_name")))
            == {tuple(call[:2]) for call in read_logged_calls(log_path)}
            == expected_listings
        )


def test_long_listing_is_fetched_in_parallel_within_concurrency_limit(spark, tmp_path):
    log_path = tmp_path / "log"
    register_service(
        "register",
        make_recording_service(log_path, seconds=0.2),
        VIEW_PAGING,
        make_view_listings(spark, (400, "v")),
    )
    pages_df = (
        spark.read.format("register")
        .load()
        .filter("page_no < 400")
        .selectExpr("page_no", "spark_partition_id()")
    )
    page_numbers, partition_ids = zip(*to_sorted_tuples(pages_df))
    assert page_numbers == tuple(range(400)) and len(set(partition_ids)) > 1
    events = sorted(
        event
        for *_, start_time, end_time in read_logged_calls(log_path)
        for event in [(start_time, 1), (end_time, -1)]
    )
    assert (
        8 < max(itertools.accumulate(delta for _, delta in events)) <= 40
        and len(events) < 2 * 460
    )


def test_infinite_pagination_raises_but_long_listing_is_fully_read(spark):
    page_count = 5 * PAGE_COUNT_CHECK_THRESHOLD

    def request(table, key):
        has_data = key["view_name"] == "endless" or key["page_no"] < page_count
        return 200, json.dumps({"data": [key["page_no"]] * has_data})

    service_df = read_service_table(
        Service(request, 2),
        VIEW_PAGING,
        make_view_listings(spark, (1, "long"), (1, "endless")),
    )
    long_listing_df = service_df.filter("view_name = 'long'").select(
        "page_no", "scan_complete"
    )
    assert to_sorted_tuples(long_listing_df) == [
        (page_no, True) for page_no in range(page_count)
    ]
    with pytest.raises(Exception, match="endless.* never ends"):
        service_df.count()


def test_incomplete_scan_fails_strict_read_even_without_records(spark, tmp_path):
    listings_df = make_view_listings(spark, (2, "v"), (-9, "v"))
    service_df = read_service_table(
        make_recording_service(tmp_path / "log"), VIEW_PAGING, listings_df, strict=True
    )
    assert service_df.filter("site_id = 2").count() == 4
    with pytest.raises(Exception, match="-9.* lacks page 0"):
        service_df.count()


def test_records_preserve_json_nulls_and_number_formatting(spark):
    record = r'{ "a" : 1.50, "b": [1E2, -0, null], "a": "é🙂\n \ud83d", "c": {} }'
    bodies = {
        (1, "groups", 0): '{"results": ['
        + record
        + ', "text"], "paging": {"next": "on"}}',
        (1, "groups", 1): '{"results": null, "paging": {"next": "on"}}',
        (1, "groups", 2): '{"results": [true], "paging": {"next": ""}}',
        (1, "hosts", 0): '{"data": [7]}',
        **{
            (2 + i, "hosts", 0): body
            for i, body in enumerate(
                ['{"data": [NaN]}', '{"data": [1]} x', "[1]", None]
            )
        },
    }
    service = Service(lambda table, key: (200, bodies[tuple(key.values())]))
    listings_df = create_small_dataframe(
        spark, [page_key[:2] for page_key in bodies], "site_id bigint, endpoint string"
    )
    assert to_sorted_tuples(read_service_table(service, SAN_PAGING, listings_df)) == [
        (
            1,
            "groups",
            0,
            0,
            r'{"a":1.50,"b":[1E2,-0,null],"a":"é🙂\n \ud83d","c":{}}',
            True,
        ),
        (1, "groups", 0, 1, '"text"', True),
        (1, "groups", 2, 0, "true", True),
        (1, "hosts", 0, 0, "7", True),
    ]
