"""Reassemble paginated listings from replies in the landing zone.

A scan consists of all replies for one listing at one site. Valid replies are deduplicated per page, keeping
the highest ``reply_id``. A scan's records come from consecutive pages, from page 0 through its last page.
A page without a valid reply makes the scan incomplete, and only the records before that page are kept.

Pages stay distributed across the cluster throughout. Only page numbers are aggregated per scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    expr,
    max_by,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

from rackledger.functions.payloads import parse_json_object
from rackledger.functions.text import null_if_empty
from rackledger.operators.columns import quoted
from rackledger.operators.joins import join_summary
from rackledger.operators.rows import with_optimizer_barrier, with_expensive_column
from rackledger.scratch import materialize
from rackledger.sources.landing import Landing

_PAGE_READ_CONDITION = "page_no >= 0 AND page_no < pages_read"


@dataclass(frozen=True)
class Paging:
    """Pagination configuration for a service's listings.

    ``keys`` identify a scan, and the last key is the listing name. ``records_field`` holds a page's records. A scan
    ends at the first page with a null or empty value at the ``next_page`` path or, if no path is set, with no records.
    ``unpaged`` maps each listing that only has page 0 to the field holding its records.
    """

    table: str
    keys: tuple[str, ...]
    records_field: str
    next_page: tuple[str, ...] = ()
    unpaged: Mapping[str, str] = field(default_factory=dict)

    @property
    def listing(self) -> str:
        return self.keys[-1]

    def good_body(self) -> Column:
        """Return the parsed body if the status is 200 and the body is a well-formed JSON object, otherwise null."""
        fields = [
            f"{quoted(name)} array<string>"
            for name in sorted({self.records_field, *self.unpaged.values()})
        ]
        if self.next_page:
            fields.append(
                " struct<".join(map(quoted, self.next_page))
                + " string"
                + ">" * (len(self.next_page) - 1)
            )
        return when(
            col("http_status") == 200, parse_json_object(col("body"), ", ".join(fields))
        )

    def records(self, get_field: Callable[[str], Column]) -> Column:
        """Return a page's records, using ``get_field`` to read the relevant field from its body."""
        records = get_field(self.records_field)
        for listing, field_name in self.unpaged.items():
            records = when(
                col(self.listing) == listing, get_field(field_name)
            ).otherwise(records)
        return records

    def is_last(self, body: Column) -> Column:
        """Return whether a page is the last in its scan, given its body from :meth:`good_body`."""
        if self.next_page:
            is_last_page = null_if_empty(reduce(getitem, self.next_page, body)).isNull()
        else:
            is_last_page = zeroifnull(array_size(body[self.records_field])) == 0
        return col(self.listing).isin(*self.unpaged) | is_last_page


RESOURCE_PAGING = Paging(
    "resource_pages", ("site_id", "run_date", "resource_kind"), "resourceList"
)
VIEW_PAGING = Paging(
    "view_pages", ("site_id", "view_name"), "data", unpaged={"catalog": "data"}
)
SAN_PAGING = Paging(
    "san_pages",
    ("site_id", "endpoint"),
    "results",
    ("paging", "next"),
    unpaged={"hosts": "data"},
)


@dataclass(frozen=True)
class Scans:
    """A service's scans, with pages from :func:`select_page_replies` and extents from :func:`summarize_scans`."""

    paging: Paging
    pages: DataFrame
    extents: DataFrame

    @classmethod
    def read(cls, landing: Landing, paging: Paging, *listings: str) -> Scans:
        """Read scans from the landing zone for the given listings, or for all listings if none are given."""
        replies = landing.payloads(paging.table)
        return cls.of(
            (
                replies.filter(col(paging.listing).isin(*listings))
                if listings
                else replies
            ),
            paging,
        )

    @classmethod
    def of(cls, replies: DataFrame, paging: Paging, typed: bool = False) -> Scans:
        """Build scans from replies. If ``typed`` is set, records are variants instead of JSON strings."""
        pages = with_optimizer_barrier(select_page_replies(replies, paging, typed))
        return cls(paging, pages, summarize_scans(pages, paging))

    def materialized(self) -> Scans:
        """Return a copy with pages and extents materialized, so multiple actions don't recompute them."""
        pages = materialize(self.pages)
        return Scans(
            self.paging, pages, materialize(summarize_scans(pages, self.paging))
        )

    def broken(self) -> DataFrame:
        """Return the incomplete scans, each with its first ``missing_page``."""
        incomplete_scans = self.extents.filter("NOT complete")
        return incomplete_scans.selectExpr(
            *self.paging.keys, "pages_read AS missing_page"
        )

    def records(self) -> DataFrame:
        """Return one row per ``record`` with its scan keys, ``page_no`` and zero-based ``record_no``."""
        pages = join_summary(
            self.pages, self.extents, self.paging.keys, match_nulls=True
        )
        pages_in_range = pages.filter(_PAGE_READ_CONDITION)
        return pages_in_range.selectExpr(
            *self.paging.keys,
            "page_no",
            "posexplode(page.records) AS (record_no, record)",
        )

    def audit(self) -> DataFrame:
        """Return each scan's extent and its counts of ``records``, ``ignored_pages`` and ``failed_replies``."""
        is_in_range = expr(_PAGE_READ_CONDITION)
        return (
            join_summary(self.pages, self.extents, self.paging.keys, match_nulls=True)
            .groupBy(*self.paging.keys, "pages_read", "complete")
            .agg(
                zeroifnull(F.sum(when(is_in_range, array_size("page.records")))).alias(
                    "records"
                ),
                count_if(~is_in_range & col("page").isNotNull()).alias("ignored_pages"),
                F.sum("failed_replies").alias("failed_replies"),
            )
        )


def select_page_replies(
    replies: DataFrame, paging: Paging, typed: bool = False
) -> DataFrame:
    """Deduplicate replies to one row per scan and ``page_no``, with a count of ``failed_replies``.

    ``page`` holds ``records`` and ``is_last`` from the latest valid reply, or null if there is none.
    """
    body = col("body")
    records = paging.records(body.getField)
    if typed:
        fields = try_variant_get(try_parse_json(body), "$", "map<string, variant>")
        replies = with_expensive_column(replies, "fields", fields)
        records = try_variant_get(
            paging.records(col("fields").getItem), "$", "array<variant>"
        )
    page = struct(records.alias("records"), paging.is_last(body).alias("is_last"))
    return (
        with_expensive_column(replies, "body", paging.good_body())
        .groupBy(*paging.keys, "page_no")
        .agg(
            max_by(page, when(body.isNotNull(), col("reply_id"))).alias("page"),
            count_if(body.isNull()).alias("failed_replies"),
        )
    )


def summarize_scans(pages: DataFrame, paging: Paging) -> DataFrame:
    """Return each scan's ``pages_read``, counted from page 0, and whether it is ``complete``."""
    # The expected pages are page 0 and the successor of every page seen. The lowest one without a valid
    # reply is the first gap, so gaps can be detected without sorting a scan's pages.
    expected_pages = pages.selectExpr(
        *paging.keys,
        """stack(3,
                 0L, false, false,
                 bigint(page_no), page IS NOT NULL, page.is_last,
                 page_no + 1L, false, false) AS (number, is_good, is_last)""",
    )
    scan_bounds = (
        expected_pages.filter("number >= 0")
        .groupBy(*paging.keys, "number")
        .agg(expr("any(is_good) AS is_good"), expr("any(is_last) AS is_last"))
        .groupBy(*paging.keys)
        .agg(
            expr("min(number) FILTER (WHERE NOT is_good) AS first_gap"),
            expr("min(number) FILTER (WHERE is_last) AS last_page"),
        )
    )
    return scan_bounds.selectExpr(
        *paging.keys,
        "least(first_gap, last_page + 1) AS pages_read",
        "coalesce(last_page < first_gap, false) AS complete",
    )


def extract_first_page_records(replies: DataFrame, paging: Paging) -> DataFrame:
    """Return the ``record`` strings from each scan's page 0, which are valid regardless of later pages."""
    pages = select_page_replies(replies.filter("page_no = 0"), paging)
    return pages.selectExpr(*paging.keys, "explode(page.records) AS record")
