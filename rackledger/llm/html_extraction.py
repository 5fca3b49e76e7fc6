"""Extract the main text of web pages by diffing each against its partner: the page with the nearest URL on its host.

Pages with neighbouring URLs tend to share a template, so their text lines are aligned by longest common subsequence and
the shared lines are removed. Markup heuristics correct two errors that diffing alone would make: keeping adverts and
comments that vary between pages, and removing content that two articles share.

Pages are deduplicated by host and content, so a page is never compared with an exact duplicate. URLs are
range-partitioned, so a large host spans many tasks. Only the partner's line hashes are joined to each page.
"""

import json
import zlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    equal_null,
    expr,
    lag,
    lead,
    lit,
    lower,
    regexp_extract,
    spark_partition_id,
    split,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from rackledger.llm.alignment import lcs_indices
from rackledger.llm.article_bounds import find_article_indices
from rackledger.llm.expressions import null_to_empty
from rackledger.llm.html_lines import Line, extract_text_lines
from rackledger.operators.joins import join_summary
from rackledger.operators.rows import with_optimizer_barrier
from rackledger.scratch import materialize

# A partner sharing at least this fraction of a page's prose is a near-duplicate.
DUPLICATE_PAGE_RATIO = 2 / 3

_URL_PATTERN = (
    r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?([^/?#]*)([^#]*)"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each full ``html`` document as newline-separated text blocks in document order.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` (length in code points), ``partner_id`` (the page it was
    compared with), ``shared_lines`` (number of lines removed by the diff) and ``marked_lines`` (number of further lines
    removed based on markup).

    Null or empty ``html`` produces empty text. A page with a null or hostless URL, or the only page on its host, has no
    partner and is filtered by markup alone. Ties between equally near URLs go to the earlier one. Each input row
    produces one output row, including long, duplicate and null-id rows, so empty input returns no rows. Extra columns
    are ignored regardless of name.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    with_url_parts = pages.select(
        "page_id", "url", "html", lower(host).alias("host"), path.alias("path")
    )
    hashed = with_url_parts.withColumn(
        "page", _read(null_to_empty("html"), outline, pa.list_(pa.int64()))
    )
    first_page = expr(
        "min(struct(struct(host, path, page_id, page.content) AS address, page.lines AS outline)) AS first"
    )
    deduplicated = materialize(
        hashed.groupBy("host", "page.content").agg(first_page).select("first.*")
    )
    pairs = pair_nearest_urls(deduplicated).join(
        deduplicated.withColumnRenamed("address", "partner"), "partner"
    )
    partners = pairs.selectExpr(
        "address.host", "address.content", "partner.page_id AS partner_id", "outline"
    )

    compressed = with_url_parts.withColumn(
        "page", _read(null_to_empty("html"), _compress_lines, pa.binary())
    )
    paired = join_summary(
        with_optimizer_barrier(compressed.select("page_id", "url", "host", "page.*")),
        partners,
        ["host", "content"],
    )
    return paired.withColumn("main", _main_text("lines", "outline")).selectExpr(
        "page_id",
        "url",
        "main.text",
        "bigint(length(main.text)) AS n_chars",
        "partner_id",
        "main.shared_lines",
        "main.marked_lines",
    )


def pair_nearest_urls(addresses: DataFrame) -> DataFrame:
    """Pair each distinct ``address``, a struct starting with host and path, with its nearest ``partner``.

    The partner is the adjacent address in sort order on the same host with the longer common path prefix; ties go to
    the earlier one. No other page on the host shares a longer prefix. A neighbour with an identical path ranks last.
    """
    with_host = addresses.where("address.host != ''").select("address.host", "address")
    partitioned = materialize(
        with_host.repartitionByRange("address").withColumn(
            "range", spark_partition_id()
        )
    )
    by_host = Window.partitionBy("host").orderBy("range")
    by_range = Window.partitionBy("host", "range").orderBy("address")
    partition_bounds = partitioned.groupBy("host", "range").agg(
        F.min("address").alias("first"), F.max("address").alias("last")
    )
    adjacent_bounds = partition_bounds.select(
        "host",
        "range",
        lag("last").over(by_host).alias("earlier"),
        lead("first").over(by_host).alias("later"),
    )
    with_neighbours = partitioned.join(adjacent_bounds, ["host", "range"]).select(
        "address",
        coalesce(lag("address").over(by_range), "earlier").alias("earlier"),
        coalesce(lead("address").over(by_range), "later").alias("later"),
    )
    nearest = when(
        _url_similarity("earlier") >= _url_similarity("later"), col("earlier")
    ).otherwise(col("later"))
    return with_optimizer_barrier(
        with_neighbours.select("address", nearest.alias("partner"))
    ).where("partner IS NOT NULL")


def extract_main_lines(
    lines: Sequence[Line], partner_hashes: Sequence[int]
) -> tuple[list[Line], int]:
    """Return the article's lines and the number of template lines removed by the diff."""
    shared = set(lcs_indices(outline(lines), partner_hashes))
    prose_lengths = {
        i: len(line.text)
        for i, line in enumerate(lines)
        if line.is_prose and not line.in_chrome
    }
    is_near_duplicate = sum(
        prose_lengths.get(i, 0) for i in shared
    ) >= DUPLICATE_PAGE_RATIO * sum(prose_lengths.values())
    template = shared - {
        i
        for i in prose_lengths
        if is_near_duplicate or lines[i].article and not lines[i].is_suspect
    }
    candidates = [
        i for i, line in enumerate(lines) if i not in template and not line.in_chrome
    ]
    # The diff already handled suspected boilerplate inside articles. Elsewhere, drop it unless it is the main text.
    trusted = [i for i in candidates if lines[i].article or not lines[i].is_suspect]
    titles = [i for i in candidates if lines[i].is_title]
    if any(i in prose_lengths and i not in titles for i in trusted) and (
        not titles or titles[-1] in trusted
    ):
        candidates = trusted
    return [lines[i] for i in find_article_indices(lines, candidates)], len(template)


def outline(lines: Sequence[Line]) -> list[int]:
    """Hash each line to a value that fits in a signed 64-bit integer."""
    return [_hash(line.text) for line in lines]


def _url_similarity(neighbour_col: str) -> Column:
    path = col("address.path")
    neighbour_path = col(f"{neighbour_col}.path")
    first_difference = array_position(
        zip_with(split(path, ""), split(neighbour_path, ""), equal_null), False
    )
    return coalesce(first_difference, lit(-1))


def _read(
    html: Column,
    encode_lines: Callable[[list[Line]], object],
    encoded_type: pa.DataType,
) -> Column:
    """Parse HTML into a struct of its ``content`` hash and its ``lines``, encoded with ``encode_lines``."""
    result_type = pa.struct([("content", pa.int64()), ("lines", encoded_type)])

    def parse_page(page: str) -> tuple[int, object]:
        lines = extract_text_lines(page)
        return _hash(
            "\n".join(line.text for line in lines if not line.in_chrome)
        ), encode_lines(lines)

    @arrow_udf(from_arrow_type(result_type))
    def read_pages(pages: pa.Array) -> pa.Array:
        return pa.array([parse_page(page.as_py()) for page in pages], result_type)

    return read_pages(html)


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text) >> 1


def _compress_lines(lines: list[Line]) -> bytes:
    """Compress lines with zlib: they dominate the shuffle size, and Spark's own codec has no entropy coding."""
    return zlib.compress(json.dumps(lines, ensure_ascii=False).encode(), 1)


def _main_text(lines: str, partner_hashes: str) -> Column:
    def extract(
        pages: pa.Array, hash_lists: pa.Array
    ) -> Iterator[tuple[str, int, int]]:
        for compressed, hashes in zip(pages, hash_lists):
            all_lines = [
                Line(*fields)
                for fields in json.loads(zlib.decompress(compressed.as_py()))
            ]
            main_lines, shared_count = extract_main_lines(
                all_lines, hashes.as_py() or []
            )
            yield "\n".join(line.text for line in main_lines), shared_count, len(
                all_lines
            ) - len(main_lines) - shared_count

    @arrow_udf("text string, shared_lines bigint, marked_lines bigint")
    def extract_main_texts(pages: pa.Array, hash_lists: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [
                ("text", pa.string()),
                ("shared_lines", pa.int64()),
                ("marked_lines", pa.int64()),
            ]
        )
        return pa.array(extract(pages, hash_lists), result_type)

    return extract_main_texts(lines, partner_hashes)
