"""Tests for API extraction, using stub request functions with no network access."""

import itertools
import json
import time
from collections import Counter
from datetime import timedelta

import pytest

from rackledger.audits.fetches import resource_fetch_outcomes
from rackledger.errors import LoadError
from rackledger.plans.extraction import refetch_resources
from rackledger.session import create_small_dataframe
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing
from rackledger.sources.scans import VIEW_PAGING, Scans
from rackledger.sources.services import (
    PAYLOAD,
    Service,
    fetch_by_key,
    fetch_in_chunks,
    ingest_missing_replies,
    ingest_pages,
)
from tests.comparing import (
    with_read_counter,
    get_executed_plan,
    records,
    to_sorted_tuples,
)
from tests.landing_builder import NOON


def test_failed_request_does_not_block_other_keys(spark):
    def request(table, key):
        if key["id"] == 3:
            raise TimeoutError("no answer")
        return 200, f"{table} {key['id']}"

    replies_df = fetch_by_key(
        Service(request), "things", spark.range(10_000).selectExpr("id % 5000 AS id")
    )
    expected = [(i, 200, f"things {i}", None) for i in range(5000)]
    expected[3] = (3, None, None, "TimeoutError: no answer")
    assert (
        to_sorted_tuples(replies_df.select("id", "http_status", "body", "error_text"))
        == expected
    )
    assert replies_df.select("reply_id").distinct().count() == 5000


@pytest.mark.parametrize("limit", [3, 40])
def test_requests_run_concurrently_within_limit(spark, limit):
    def request(table, key):
        start_time = time.time()
        time.sleep(0.2)
        return 200, json.dumps([(start_time, 1), (time.time(), -1)])

    replies = records(
        fetch_by_key(Service(request, limit), "things", spark.range(6 * limit))
    )
    events = sorted(event for reply in replies for event in json.loads(reply["body"]))
    assert 1 < max(itertools.accumulate(delta for _, delta in events)) <= limit


def test_pagination_stops_at_last_page_or_first_failure(spark, target):
    def request(table, key):
        if key["view_name"] == "failing" and key["page_no"] == 5:
            return 503, None
        return 200, json.dumps(
            {"data": [key["page_no"]] * (key["page_no"] < key["site_id"])}
        )

    listings = [(0, "v"), (4, "v"), (11, "v"), (1000, "failing"), (1000, "catalog")]
    listings = create_small_dataframe(
        spark, listings, "site_id bigint, view_name string"
    )
    replies_df = ingest_pages(
        Service(request), Landing(spark, target), VIEW_PAGING, listings
    )
    assert to_sorted_tuples(
        Scans.of(replies_df, VIEW_PAGING)
        .audit()
        .select("site_id", "view_name", "records", "complete")
    ) == [
        (0, "v", 0, True),
        (4, "v", 4, True),
        (11, "v", 11, True),
        (1000, "catalog", 1, True),
        (1000, "failing", 5, False),
    ]
    request_counts = Counter(
        (reply["site_id"], reply["view_name"], reply["page_no"])
        for reply in records(replies_df)
    )
    assert set(request_counts.values()) == {1} and [
        page for page in request_counts if page[1] == "catalog"
    ] == [(1000, "catalog", 0)]


@pytest.mark.parametrize("pages_per_wave, most_waves", [(1, 21), (4, 8)])
def test_long_listing_needs_few_fetch_rounds_despite_nonempty_pages_past_end(
    spark, target, monkeypatch, pages_per_wave, most_waves
):
    def request(table, key):
        has_data = (
            key["page_no"] < 1000
            or key["view_name"] == "strays"
            and key["page_no"] in (1001, 1003, 1007)
        )
        return 200, json.dumps({"data": [key["page_no"]] * has_data})

    fetch_calls = []
    read_calls = []
    original_fetch = Service.replies
    original_read = Landing.table
    monkeypatch.setattr(
        Service, "replies", lambda *args: fetch_calls.append(1) or original_fetch(*args)
    )
    monkeypatch.setattr(
        Landing, "table", lambda *args: read_calls.append(1) or original_read(*args)
    )
    listings_df = create_small_dataframe(
        spark, [(1, "plain"), (1, "strays")], "site_id bigint, view_name string"
    )
    service = Service(request, pages_per_wave=pages_per_wave)
    landing_zone = Landing(spark, target)
    replies_df = ingest_pages(service, landing_zone, VIEW_PAGING, listings_df)
    actual_df = (
        Scans.of(replies_df, VIEW_PAGING).records().select("view_name", "page_no")
    )
    assert to_sorted_tuples(actual_df) == list(
        itertools.product(["plain", "strays"], range(1000))
    )
    assert (
        len(fetch_calls) <= most_waves
        and len(read_calls) == 2
        and replies_df.count() < 2 * 1020
    )
    fetch_calls.clear()
    assert (
        ingest_pages(service, landing_zone, VIEW_PAGING, listings_df).count()
        == replies_df.count()
        and not fetch_calls
    )


def test_resumed_scan_fetches_missing_pages(spark, landing):
    for page_no, page in [(0, [0]), (7, [7]), (15, [])]:
        landing.add("view_pages", view_name="v", page_no=page_no, body={"data": page})
    service = Service(
        lambda table, key: (
            200,
            json.dumps({"data": [key["page_no"]] * (key["page_no"] < 10)}),
        )
    )
    landing_zone = Landing(spark, landing.write())
    replies_df = ingest_pages(
        service, landing_zone, VIEW_PAGING, landing_zone.table("view_pages")
    )
    assert to_sorted_tuples(
        Scans.of(replies_df, VIEW_PAGING).records().select("record")
    ) == [(str(i),) for i in range(10)]
    assert replies_df.count() == replies_df.select("page_no").distinct().count()


def test_stale_listing_is_refetched_and_superseded_by_shorter_listing(spark, landing):
    for page_no, page in enumerate([["old"], ["old"], ["old"], []]):
        landing.add("view_pages", view_name="v", page_no=page_no, body={"data": page})
    landing_zone = Landing(spark, landing.write())
    today = NOON + timedelta(days=1)
    service = Service(
        lambda table, key: (200, json.dumps({"data": ["new"] * (key["page_no"] < 2)})),
        fresh_since=today,
    )
    counts = [
        ingest_pages(
            service, landing_zone, VIEW_PAGING, landing_zone.table("view_pages")
        ).count()
        for _ in range(2)
    ]
    assert to_sorted_tuples(
        Scans.read(landing_zone, VIEW_PAGING).records().select("record")
    ) == [("new",)] * 2 and counts == [4, 4]


def test_infinite_pagination_raises_load_error(spark, target):
    service = Service(lambda table, key: (200, '{"data": [1]}'), pages_per_wave=32)
    listings_df = create_small_dataframe(
        spark, [(1, "v")], "site_id bigint, view_name string"
    )
    with pytest.raises(LoadError, match="never ends"):
        ingest_pages(service, Landing(spark, target), VIEW_PAGING, listings_df)


def test_rerun_after_failure_fetches_only_missing_replies(spark, target, monkeypatch):
    landing_zone = Landing(spark, target)
    original_append = Landing.append
    keys_df = spark.range(1000).selectExpr(
        "'nodes' AS request_kind", "string(id) AS request_key", "1 AS pass_no"
    )

    def append_and_fail_midway(self, name, df):
        original_append(self, name, df)
        if self.table(name).count() > 400:
            raise RuntimeError("stopped by the test")

    def ingest(body: str):
        service = Service(lambda table, key: (200, body), requests_per_commit=250)
        return ingest_missing_replies(service, landing_zone, "backup_replies", keys_df)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Landing, "append", append_and_fail_midway)
        ingest("first")
    committed_count = landing_zone.table("backup_replies").count()
    replies = records(ingest("second"))
    assert (
        Counter(reply["body"] for reply in replies)
        == {"first": committed_count, "second": 1000 - committed_count}
        and committed_count < 700
    )
    assert len({reply["request_key"] for reply in replies}) == 1000


def test_chunks_share_one_payload_join_and_read_only_their_own_files(spark):
    read_counter = spark.sparkContext.accumulator(0)
    payloads_df = with_read_counter(
        spark.range(250).selectExpr("id", f"id * 2 AS {PAYLOAD}"), read_counter
    )

    class PayloadService(Service):
        def with_payloads(self, table, keys):
            return keys.join(payloads_df, "id", "left")

    service = PayloadService(
        lambda table, key: (200, str(key[PAYLOAD])), requests_per_commit=100
    )
    input_files, chunk_results = [], []
    for replies_df in fetch_in_chunks(
        service, "things", spark.range(600).selectExpr("nullif(id % 300, 299) AS id")
    ):
        assert PAYLOAD not in replies_df.columns
        input_files += replies_df.inputFiles()
        chunk_results.append(to_sorted_tuples(replies_df.select("id", "body")))
    expected = [
        (None, "None"),
        *((i, str(i * 2 if i < 250 else None)) for i in range(299)),
    ]
    assert list(itertools.chain(*chunk_results)) == expected and len(chunk_results) == 3
    assert read_counter.value == 250 and len(input_files) == len(set(input_files)) >= 3


def test_body_size_is_computed_before_join_with_request_keys(spark, landing):
    for key, body in [
        ("asked", "é"),
        ("asked", "again"),
        (None, "no key"),
        ("other", "not asked"),
    ]:
        landing.add("backup_replies", request_kind="nodes", request_key=key, body=body)
    keys = [("nodes", key, 1) for key in ("asked", "asked", None)]
    keys = create_small_dataframe(
        spark, keys, "request_kind string, request_key string, pass_no int"
    )
    service = Service(lambda table, key: (200, "asked twice"))
    sizes_df = ingest_missing_replies(
        service, Landing(spark, landing.write()), "backup_replies", keys
    ).select("body_bytes")
    assert "octet_length" in get_executed_plan(sizes_df).partition("Join")[2]
    assert to_sorted_tuples(sizes_df) == [(2,), (5,), (6,)]


def test_refetches_only_requests_on_retry_list(spark, landing, target):
    landing.listing("VirtualMachine", ["vm1"])
    landing.properties("vm1", {})
    landing.stats("vm1", {}, http_status=503)
    source = landing.write()
    resource_fetch_outcomes(spark, source, target)
    retries_df = Warehouse(spark, target).table("resource_retry_list").read()
    refetch_resources(
        Service(lambda table, key: (200, "{}")), Landing(spark, source), retries_df
    )
    outcomes_df = resource_fetch_outcomes(spark, source, target).select(
        "endpoint", "attempts", "outcome"
    )
    assert to_sorted_tuples(outcomes_df) == [
        ("properties", 1, "ok"),
        ("stats", 2, "ok"),
    ]
