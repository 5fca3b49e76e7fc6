"""Spark data source for a paginated service. Pages are requested at read time and not written to the landing zone.

Pages are assigned round-robin to lanes (page number modulo lane count), which are distributed across tasks. Each lane
prefetches in batches that double in size until it hits a failed or last page, so a listing of unknown length can be
read in parallel. The scan ends at the lowest page where any lane stopped, which Spark computes afterwards.
"""

import json
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import Any

import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, Window
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    posexplode,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from rackledger.errors import LoadError
from rackledger.filesystem import Location
from rackledger.scratch import new_scratch_path
from rackledger.sources.scans import Paging
from rackledger.sources.services import MAX_PAGE_NO, Service

# Minimum lanes per listing, if there are enough tasks. Each lane requests a page past the end.
MIN_LANES = 4

# After this many pages, a lane makes one extra request to verify that pagination terminates.
PAGE_COUNT_CHECK_THRESHOLD = 1000

_PAGE_FIELDS_DDL = "page_no int, lanes int, outcome string, records array<string>"

# Maps Spark pushdown filters to Arrow expressions. As in Spark, null never matches a comparison.
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda column, values: column.isin(values),
    api.StringStartsWith: lambda column, text: pc.starts_with(column, text),
    api.StringEndsWith: lambda column, text: pc.ends_with(column, text),
    api.StringContains: lambda column, text: pc.match_substring(column, text),
}


def register_service(
    name: str, service: Service, paging: Paging, listings: DataFrame
) -> None:
    """Register a source so ``spark.read.format(name).load()`` returns pages of ``listings``, keyed by ``paging.keys``.

    Each row has the listing keys, the number of ``lanes``, ``page_no``, ``records`` as compact JSON, and an ``outcome``
    of more, last or failed. Pages past the end of a scan may be included. Filters on key columns skip the requests for
    excluded listings. To support this, filter pushdown for Python data sources is enabled on the session.

    Listings may be any length, but the read fails if one still reports more pages at the maximum page number.
    """
    spark = listings.sparkSession
    listings = listings.select(*paging.keys).distinct()
    listings_dir = Location(spark, new_scratch_path(spark, "listings"))
    listings.write.parquet(listings_dir.path)
    request = partial(service.request, paging.table)
    num_tasks = service.tasks(spark)
    page_fetcher = _Pages(
        request, paging.listing, paging.records_field, paging.next_page, paging.unpaged
    )
    reader_args = (
        listings_dir.absolute(),
        paging.keys,
        page_fetcher,
        num_tasks,
        service.max_in_flight // num_tasks,
    )
    page_schema = StructType([*listings.schema, *StructType.fromDDL(_PAGE_FIELDS_DDL)])

    class ServiceSource(api.DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return page_schema

        def reader(self, schema: StructType) -> api.DataSourceReader:
            return _Reader(*reader_args)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ServiceSource)


def extract_service_records(
    pages: DataFrame, paging: Paging, strict: bool = False
) -> DataFrame:
    """Return one row per record with its keys, ``page_no``, ``record_no``, ``record_json`` and ``scan_complete``.

    An incomplete scan keeps the records before its first failed page, or fails the read in ``strict`` mode. Each lane's
    terminal page is replicated to all lanes, so pages are read once and listings stay partitioned by lane. Filters on
    the result's key columns are pushed down to the source.
    """
    # Spark reuses the last pushed-down filters when a query has none. This predicate ensures there is always one.
    replicated_df = pages.filter("page_no >= 0").withColumn(
        "lane",
        expr(
            "explode(if(outcome = 'more', array(page_no % lanes), sequence(0, lanes - 1)))"
        ),
    )
    scan_end = F.min(
        expr(
            "if(outcome = 'more', NULL, struct(page_no, outcome = 'last' AS complete))"
        )
    )
    pages_with_end = replicated_df.withColumn(
        "stop", scan_end.over(Window.partitionBy(*paging.keys, "lane"))
    )
    records = expr(
        "if(page_no <= stop.page_no AND page_no % lanes = lane, records, NULL)"
    )
    if strict:
        error_message = format_string(
            "the scan %s lacks page %d", to_json(struct(*paging.keys)), "stop.page_no"
        )
        records = when(col("stop.complete"), records).otherwise(
            raise_error(error_message)
        )
    exploded = posexplode(records).alias("record_no", "record_json")
    return pages_with_end.select(
        *paging.keys, "page_no", exploded, col("stop.complete").alias("scan_complete")
    )


@dataclass
class _LaneCursor:
    """Tracks the next page to request and the prefetch size for one lane of the listing ``key``."""

    key: dict[str, Any]
    page_no: int
    ahead: int = 1
    has_stopped: bool = False


@dataclass
class _Reader(api.DataSourceReader):
    """Fetches pages for the listing keys that are stored in the ``listings`` directory and match ``condition``."""

    listings: str
    keys: tuple[str, ...]
    fetch: "_Pages"
    tasks: int
    threads: int
    condition: pc.Expression | None = None

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        conditions = (
            condition
            for condition in map(self._as_condition, filters)
            if condition is not None
        )
        self.condition = reduce(operator.and_, conditions, pc.scalar(True))
        # Return all filters so Spark re-evaluates them with its own null and type semantics.
        return filters

    def partitions(self) -> list[api.InputPartition]:
        num_listings = ds.dataset(self.listings).count_rows(self.condition)
        num_lanes = min(max(MIN_LANES, self.tasks // max(num_listings, 1)), self.tasks)
        return [
            api.InputPartition((task_index, num_lanes))
            for task_index in range(self.tasks)
        ]

    def read(self, partition: api.InputPartition) -> Iterator[tuple]:
        task_index, num_lanes = partition.value
        pending, active = (
            islice(self._lanes(num_lanes), task_index, None, self.tasks),
            [],
        )
        with ThreadPoolExecutor(self.threads) as pool:
            while active := [*active, *islice(pending, self.threads - len(active))]:
                batch = [
                    (lane, lane.page_no + num_lanes * offset)
                    for lane in active
                    for offset in range(lane.ahead)
                ]
                results = pool.map(
                    self.fetch,
                    [{**lane.key, "page_no": page_no} for lane, page_no in batch],
                )
                for (lane, page_no), (outcome, records) in zip(batch, results):
                    if not lane.has_stopped:
                        yield *lane.key.values(), page_no, num_lanes, outcome, records
                        lane.page_no, lane.ahead = page_no + num_lanes, min(
                            lane.ahead + 1, self.threads
                        )
                        lane.has_stopped = outcome != "more"
                        if (
                            page_no // num_lanes == PAGE_COUNT_CHECK_THRESHOLD
                            and not lane.has_stopped
                        ):
                            self._require_end(lane.key)
                active = [lane for lane in active if not lane.has_stopped]

    def _require_end(self, key: Mapping[str, Any]) -> None:
        outcome, _ = self.fetch({**key, "page_no": MAX_PAGE_NO})
        if outcome == "more":
            raise LoadError(
                f"the listing {key} never ends; does the request function pass the page on?"
            )

    def _lanes(self, num_lanes: int) -> Iterator[_LaneCursor]:
        """Yield all listings' lanes in the same order in every task, rotated so each task gets some early pages."""
        batches = ds.dataset(self.listings).to_batches(filter=self.condition)
        for index, key in enumerate(
            key for batch in batches for key in batch.to_pylist()
        ):
            is_paged = key[self.keys[-1]] not in self.fetch.unpaged
            yield from (
                (
                    _LaneCursor(key, (index + offset) % num_lanes)
                    for offset in range(num_lanes)
                )
                if is_paged
                else [_LaneCursor(key, 0)]
            )

    def _as_condition(self, spark_filter: api.Filter) -> pc.Expression | None:
        is_negated = isinstance(spark_filter, api.Not)
        predicate = spark_filter.child if is_negated else spark_filter
        if (
            type(predicate) not in _COMPARISONS
            or predicate.attribute[0] not in self.keys
        ):
            return None
        condition = _COMPARISONS[type(predicate)](
            pc.field(predicate.attribute[0]), predicate.value
        )
        return ~condition if is_negated else condition


@dataclass(frozen=True)
class _Pages:
    """Fetches a page and returns its outcome and records according to a :class:`Paging` configuration."""

    request: Callable
    listing: str
    records_field: str
    next_page: tuple[str, ...]
    unpaged: Mapping[str, str]

    def __call__(self, key: Mapping[str, Any]) -> tuple[str, list[str] | None]:
        try:
            status, text = self.request(key)
            body = _parse_verbatim(text) if status == 200 else None
        except Exception:
            return "failed", None
        if not isinstance(body, tuple):
            return "failed", None
        raw_records = _get_member(
            body, self.unpaged.get(key[self.listing], self.records_field)
        )
        records = (
            list(map(_to_compact_json, raw_records))
            if isinstance(raw_records, list)
            else []
        )
        has_more = (
            reduce(_get_member, self.next_page, body) not in (None, "")
            if self.next_page
            else records
        )
        return (
            "more" if has_more and key[self.listing] not in self.unpaged else "last"
        ), records


def _parse_verbatim(text: str) -> Any:
    """Parse strict JSON, keeping objects as tuples of all key-value pairs and numbers as their literal bytes."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is no JSON")

    number_hooks = {
        "parse_int": str.encode,
        "parse_float": str.encode,
        "parse_constant": reject_constant,
    }
    return json.loads(text, object_pairs_hook=tuple, **number_hooks)


def _get_member(value: Any, name: str) -> Any:
    return dict(value).get(name) if isinstance(value, tuple) else None


def _to_compact_json(value: Any) -> str:
    match value:
        case tuple():
            return (
                "{"
                + ",".join(
                    f"{_to_compact_json(name)}:{_to_compact_json(member)}"
                    for name, member in value
                )
                + "}"
            )
        case list():
            return "[" + ",".join(map(_to_compact_json, value)) + "]"
        case bytes():
            return value.decode()
    # Lone surrogates can't be encoded as UTF-8, so they stay escaped.
    return (
        json.dumps(value, ensure_ascii=False).encode(errors="backslashreplace").decode()
    )
