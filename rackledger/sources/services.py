"""Fetch from live services on the executors, using a caller-supplied request function.

That function handles URLs, authentication, timeouts and retries. Spark may retry a task, so the same request can be
sent twice. Replies are committed to the landing zone in chunks, so a task failure or interruption loses at most one
chunk, and a rerun fetches only the missing replies.
"""

import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from math import ceil
from pkgutil import resolve_name
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rackledger.errors import LoadError
from rackledger.functions.dates import timestamp_ntz_literal
from rackledger.operators.columns import union_by_name
from rackledger.operators.joins import join_summary, find_missing_keys
from rackledger.scratch import (
    materialize,
    materialize_ranges,
    materialize_with,
    release,
    scratch_scope,
)
from rackledger.session import create_small_dataframe
from rackledger.sources.landing import SCHEMAS, Landing
from rackledger.sources.scans import Paging, select_page_replies

MAX_PAGE_NO = 2**31 - 1

# Column for request data other than the key. It is passed to the request function but excluded from the reply.
PAYLOAD = "_payload"

_MAX_TASKS = 1024
_REQUESTS_PER_BATCH = 512
_REPLY_SCHEMA = pa.schema(
    {
        "reply_id": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error_text": pa.string(),
    }
)

Request = Callable[[str, Mapping[str, Any]], tuple[int | None, str | None]]


@dataclass(frozen=True)
class Service:
    """A request function and its fetch settings.

    ``request(table, key)`` returns the status and body of one reply, or raises. ``table`` is the target landing table,
    and ``key`` holds the columns that identify the request in that table.

    At most ``max_in_flight`` calls run concurrently across the cluster, provided ``spark.speculation`` is off. Replies
    are committed roughly every ``requests_per_commit`` requests. The search for a listing's last page probes
    ``pages_per_wave`` pages per round. Replies fetched before ``fresh_since`` (UTC) are stale and are fetched again.
    """

    request: Request
    max_in_flight: int = 40
    requests_per_commit: int = 20_000
    pages_per_wave: int = 4
    fresh_since: datetime = datetime.min

    @classmethod
    def of(cls, request: Request | str | None, max_in_flight: int) -> "Service":
        """Create a service from a request function or its ``module:function`` import path."""
        if request is None:
            raise LoadError("name the function that makes a request")
        return cls(
            resolve_name(request) if isinstance(request, str) else request,
            max_in_flight,
        )

    def tasks(self, spark: SparkSession) -> int:
        """Return the number of tasks to distribute concurrent requests across."""
        return min(
            self.max_in_flight, spark.sparkContext.defaultParallelism, _MAX_TASKS
        )

    def with_payloads(self, table: str, keys: DataFrame) -> DataFrame:
        """Return ``keys`` unchanged. Override to add request data from another table as :data:`PAYLOAD`.

        This is called once per fetch, before chunking, to avoid repeating the join for every chunk.
        """
        return keys

    def replies(self, table: str, keys: DataFrame) -> DataFrame:
        """Return each row of ``keys`` with its reply. Requests are sent every time the result is evaluated."""
        return _fetch_replies(
            self,
            table,
            keys if PAYLOAD in keys.columns else self.with_payloads(table, keys),
        )


def fetch_by_key(service: Service, table: str, keys: DataFrame) -> DataFrame:
    """Make one request per distinct row of ``keys`` in a single job, and return the keys with their replies.

    A request that raises produces a row with ``error_text`` and does not block the others.
    """
    return materialize(service.replies(table, keys.distinct()))


def fetch_in_chunks(
    service: Service, table: str, keys: DataFrame
) -> Iterator[DataFrame]:
    """Yield the replies for the distinct rows of ``keys`` in chunks. Evaluating a chunk sends its requests.

    Requests are prepared and partitioned once, so each chunk reads only its own rows regardless of the chunk count.
    """
    distinct_keys, key_count = materialize_with(keys.distinct(), count("*"))
    requests = service.with_payloads(table, distinct_keys)
    chunks = [requests] if key_count else []
    if key_count > service.requests_per_commit:
        requests_per_task = ceil(
            service.requests_per_commit / service.tasks(keys.sparkSession)
        )
        chunks = materialize_ranges(
            requests,
            keys.columns,
            ceil(key_count / service.requests_per_commit),
            requests_per_task,
        )
    for chunk in chunks:
        yield service.replies(table, chunk)
    release(distinct_keys, *chunks)


def ingest_replies(
    service: Service, landing: Landing, table: str, keys: DataFrame
) -> None:
    """Make one request per distinct row of ``keys``, and append the replies to ``table`` in chunks."""
    with scratch_scope():
        for replies in fetch_in_chunks(service, table, keys):
            landing.append(table, replies)


def ingest_missing_replies(
    service: Service, landing: Landing, table: str, keys: DataFrame
) -> DataFrame:
    """Ingest replies for keys that have no fresh reply, successful or failed. Return the replies for all ``keys``."""
    keys = materialize(keys.distinct())
    ingest_replies(
        service,
        landing,
        table,
        find_missing_keys(
            keys, _read_fresh_replies(service, landing, table), keys.columns
        ),
    )
    return _read_replies_for_keys(service, landing, table, keys)


def ingest_pages(
    service: Service, landing: Landing, paging: Paging, listings: DataFrame
) -> DataFrame:
    """Ingest the missing pages of the listings, keyed by ``paging.keys``, and return all their replies.

    A scan stops at the first final or failed page, so any such page is an upper bound, even if later pages exist. All
    listings are probed together in rounds, using exponential search to find a bound and then narrow it. The number of
    rounds is logarithmic in the page count, and each round evaluates only its own replies. The remaining pages below
    the bounds are then fetched in a single pass.

    The request function maps ``page_no`` to the service's own page, skip or offset parameter.
    """
    keys = paging.keys
    listings = materialize(listings.select(*paging.keys).distinct())
    read_listing_replies = partial(
        _read_replies_for_keys, service, landing, paging.table, listings
    )
    with scratch_scope():
        initial_bounds = listings.selectExpr(
            *keys, "array(struct(-1 AS page_no, true AS goes_on)) AS seen"
        )
        bounds, searching = _update_page_bounds(
            initial_bounds, read_listing_replies().where("page_no >= 0"), paging
        )
        while searching:
            probes, probe_replies = (
                explode(_next_probe_pages(paging, service.pages_per_wave)).alias(
                    "page_no"
                ),
                [],
            )
            for replies in fetch_in_chunks(
                service, paging.table, bounds.select(*keys, probes)
            ):
                probe_replies.append(materialize(replies))
                landing.append(paging.table, probe_replies[-1])
            bounds, searching = _update_page_bounds(
                bounds, union_by_name(probe_replies), paging
            )
        missing_pages = bounds.selectExpr(
            *keys, "explode(array_except(sequence(0, high), seen.page_no)) AS page_no"
        )
        ingest_replies(service, landing, paging.table, missing_pages)
    return read_listing_replies()


def _read_fresh_replies(service: Service, landing: Landing, table: str) -> DataFrame:
    if not landing.location(table).exists():
        landing.append(table, create_small_dataframe(landing.spark, [], SCHEMAS[table]))
    return landing.table(table).where(
        col("fetched_at") >= timestamp_ntz_literal(service.fresh_since)
    )


def _read_replies_for_keys(
    service: Service, landing: Landing, table: str, keys: DataFrame
) -> DataFrame:
    """Read fresh replies for the distinct ``keys``, adding ``body_bytes`` so summing sizes does not shuffle bodies.

    Uses an inner join because the optimizer would push a semi join below the size calculation.
    """
    replies_with_size = _read_fresh_replies(service, landing, table).withColumn(
        "body_bytes", octet_length("body")
    )
    return join_summary(
        replies_with_size, keys, keys.columns, "inner", match_nulls=True
    )


def _update_page_bounds(
    bounds: DataFrame, replies: DataFrame, paging: Paging
) -> tuple[DataFrame, bool]:
    """Add the fetched pages to each listing's ``seen``. Return the new bounds and whether any search is unfinished.

    ``high`` is the lowest page known to end a listing, and ``low`` is the highest page below it known to have a next
    page.
    """
    new_pages = select_page_replies(replies, paging).selectExpr(
        *paging.keys, "page_no", "page.is_last <=> false AS goes_on"
    )
    listings = (
        bounds.selectExpr(*paging.keys, "inline(seen)")
        .union(new_pages)
        .groupBy(*paging.keys)
        .agg(
            expr("collect_list(struct(page_no, goes_on)) AS seen"),
            expr("min(page_no) FILTER (WHERE NOT goes_on) AS high"),
        )
    )
    lower_bound = expr(
        "array_max(filter(seen.page_no, page -> (page < high) IS NOT FALSE))"
    )
    bounds, searching, max_lower_bound = materialize_with(
        listings.withColumn("low", lower_bound),
        expr("any(NOT high <=> low + 1L)"),
        F.max("low"),
    )
    if max_lower_bound == MAX_PAGE_NO:
        raise LoadError(
            "a listing never ends; does the request function pass the page on?"
        )
    return bounds, bool(searching)


def _next_probe_pages(paging: Paging, num_probes: int) -> Column:
    """Return the next pages to probe: the first few, then exponentially spaced, then evenly spaced once bounded."""
    page_sql = f"""CASE WHEN high IS NOT NULL THEN low + ceil((bigint(high) - low) * step / {num_probes + 1})
                    WHEN low < 0 THEN step - 1
                    ELSE least((low + 1) * pow(2, step) - 1, {MAX_PAGE_NO}) END"""
    pages = expr(f"transform(sequence(1, {num_probes}), step -> int({page_sql}))")
    candidate_pages = when(
        col(paging.listing).isin(*paging.unpaged), lit([0])
    ).otherwise(pages)
    return array_except(candidate_pages, array("high"))


def _fetch_replies(service: Service, table: str, requests: DataFrame) -> DataFrame:
    """Fetch replies with requests range-partitioned and sorted by key, for better cache locality in the service."""
    num_tasks = service.tasks(requests.sparkSession)
    keys = requests.drop(PAYLOAD)
    fetch = partial(
        _fetch_partition,
        partial(service.request, table),
        service.max_in_flight // num_tasks,
    )
    requests = requests.repartitionByRange(
        num_tasks, *keys.columns
    ).sortWithinPartitions(*keys.columns)
    schema = StructType(
        keys.schema.fields
        + from_arrow_schema(_REPLY_SCHEMA, prefer_timestamp_ntz=True).fields
    )
    return requests.mapInArrow(fetch, schema)


def _fetch_partition(
    request: Callable, threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    timestamp_ms = 0
    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                keys = batch.slice(start, _REQUESTS_PER_BATCH)
                replies = list(
                    pool.map(partial(_execute_request, request), keys.to_pylist())
                )
                # Combine timestamp, partition ID and position into unique IDs that increase over time.
                timestamp_ms = max(timestamp_ms + 1, time.time_ns() // 1_000_000)
                for position, reply in enumerate(replies):
                    reply["reply_id"] = (
                        timestamp_ms * _MAX_TASKS + partition_id
                    ) * _REQUESTS_PER_BATCH + position
                reply_batch = pa.RecordBatch.from_pylist(replies, _REPLY_SCHEMA)
                keys = keys.select(
                    [name for name in keys.schema.names if name != PAYLOAD]
                )
                yield pa.record_batch(
                    keys.columns + reply_batch.columns,
                    keys.schema.names + reply_batch.schema.names,
                )


def _execute_request(request: Callable, key: Mapping[str, Any]) -> dict[str, Any]:
    try:
        status, body = request(key)
        reply = {"http_status": status, "body": body}
    except Exception as error:
        reply = {"error_text": f"{type(error).__name__}: {error}"}
    return {**reply, "fetched_at": datetime.now(UTC).replace(tzinfo=None)}
