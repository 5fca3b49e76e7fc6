"""Read ``.xlsx`` workbooks from a binary column or a directory.

Spark has no built-in reader for them, so tasks stream each sheet and emit its cells as strings. Headers, types and
missing values are then handled by the same column expressions as for delimited text.

A task keeps at most one batch of rows in memory, and loads a workbook's shared string table only if it is small.
Larger tables are emitted as rows and resolved with a join.
"""

import io
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    expr,
    floor,
    get,
    isnull,
    lit,
    make_dt_interval,
    map_from_entries,
    map_values,
    posexplode,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rackledger.filesystem import open_in_task
from rackledger.functions.dates import SECONDS_PER_DAY, parse_date, spreadsheet_date
from rackledger.functions.numbers import to_double
from rackledger.operators.joins import TASKS_PER_CORE, join_summary
from rackledger.scratch import materialize, materialize_with
from rackledger.sources.cells import nullify_missing, cell, cell_position
from rackledger.sources.file_lists import listed_files
from rackledger.sources.xlsx import (
    BOOLEAN,
    CORRUPT_FILE_ERRORS,
    NUMBER,
    SHARED,
    TEXT,
    TIME,
    Row,
    Workbook,
)

# Maximum XML size of a shared string table that a task resolves in memory.
STRING_BYTES_PER_TASK = 32 * 1024 * 1024

_ROWS_PER_BATCH = 10_000
_ROW_KEY = ["file_id", "tab", "number"]
_ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "problem": pa.string(),
        "tab": pa.int32(),
        "header": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
        "kinds": pa.string(),
        "number": pa.int64(),
        "string": pa.string(),
    }
)

# Sentinel tab index that identifies the shared string table among a workbook's parts.
_STRINGS_TAB = -1


def unpack_workbooks(
    workbooks: DataFrame,
    all_sheets: bool,
    max_string_bytes: int = STRING_BYTES_PER_TASK,
) -> DataFrame:
    """Parse and materialize the first sheet in tab order, or all sheets, of every workbook in ``file_bytes``.

    The result has one row per file, with its read error in ``problem``, or null if it is readable. A readable file also
    has one row per sheet with ``tab`` and ``header``, and one row per record, which adds ``cells`` and ``kinds`` (a
    one-letter type code per cell).
    """

    def read_all_parts(workbook: Workbook, _: Mapping) -> Iterator[dict]:
        for tab in _get_part_indices(workbook, all_sheets, max_string_bytes):
            yield from _read_part_rows(workbook, tab, max_string_bytes)
        yield {}

    files = workbooks.select("file_id", "file_name", "file_bytes")
    return _finalize_unpacked_rows(
        _read_workbooks(
            files, lambda file: io.BytesIO(file["file_bytes"] or b""), read_all_parts
        )
    )


def scan_workbooks(
    spark: SparkSession,
    path: str,
    all_sheets: bool,
    max_string_bytes: int = STRING_BYTES_PER_TASK,
) -> DataFrame:
    """Like :func:`unpack_workbooks`, but read the files under ``path``. ``file_name`` holds the full path.

    There is no file size limit, as files are never loaded into a binary column. Sheets are read in parallel, each from
    its own archive entry.
    """

    def open_file(file: Mapping) -> BinaryIO:
        return open_in_task(file["file_name"])

    def list_parts(workbook: Workbook, _: Mapping) -> list[dict]:
        return [
            {},
            *(
                {"tab": tab}
                for tab in _get_part_indices(workbook, all_sheets, max_string_bytes)
            ),
        ]

    def read_part(workbook: Workbook, part: Mapping) -> Iterator[dict]:
        return _read_part_rows(workbook, part["tab"], max_string_bytes)

    listing = listed_files(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    )
    files = listing.selectExpr(
        "xxhash64(file_path) AS file_id", "file_path AS file_name"
    )
    manifest, part_count = materialize_with(
        _read_workbooks(files, open_file, list_parts), count("tab")
    )
    num_tasks = min(
        max(part_count, 1), TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    parts = (
        manifest.where("tab IS NOT NULL")
        .select(*files.columns, "tab")
        .repartition(num_tasks)
    )
    return _finalize_unpacked_rows(
        manifest.where("tab IS NULL").unionByName(
            _read_workbooks(parts, open_file, read_part)
        )
    )


def extract_workbook_records(
    unpacked: DataFrame, file_col: str = "file_id"
) -> DataFrame:
    """Return the data records with their ``file_col``, zero-based ``tab``, ``header``, ``cells`` and ``kinds``."""
    records = unpacked.where("cells IS NOT NULL")
    return records.select(
        file_col, "tab", "header", nullify_missing(col("cells")).alias("cells"), "kinds"
    )


def find_unreadable_workbooks(unpacked: DataFrame) -> DataFrame:
    """Return the files that are not valid workbooks, with the error in ``problem``."""
    return unpacked.where("problem IS NOT NULL").select(
        "file_id", "file_name", "problem"
    )


def summarize_workbooks(unpacked: DataFrame) -> DataFrame:
    """Return each workbook's ``readable`` flag, ``records`` count and, in ``header``, its sheets' column names."""
    return unpacked.groupBy("file_id", "file_name").agg(
        expr("count(problem) = 0 AS readable"),
        expr("count(cells) AS records"),
        expr("flatten(collect_set(header) FILTER (WHERE cells IS NULL)) AS header"),
    )


def boolean_cell(name: str) -> Column:
    """Return the cell's value if it is a boolean cell, otherwise null."""
    return when(_has_kind(name, BOOLEAN), cell(name) == "true")


def date_cell(name: str) -> Column:
    """Parse a date from a numeric cell or text such as 2025-03-10. Return null for other values."""
    text = cell(name)
    return when(
        _has_kind(name, NUMBER, TIME), spreadsheet_date(to_double(text))
    ).otherwise(parse_date(text))


def as_formatted(place: Column) -> tuple[Column, Column]:
    """Return the cell text at index ``place`` and whether it has a datetime format. Times are rounded to seconds."""
    text = get("cells", place)
    kind = substr("kinds", place + 1, lit(1))
    days = text.try_cast("double")
    time_of_day = make_dt_interval(secs=F.round((days - floor(days)) * SECONDS_PER_DAY))
    timestamp_text = when(
        kind == TIME, spreadsheet_date(days).cast("timestamp_ntz") + time_of_day
    ).cast("string")
    return coalesce(timestamp_text, text), timestamp_text.isNotNull()


def _has_kind(name: str, *kinds: str) -> Column:
    return get(split("kinds", ""), cell_position(name)).isin(*kinds)


def _read_workbooks(
    files: DataFrame, open_file: Callable[[Mapping], BinaryIO], read_rows: Callable
) -> DataFrame:
    """Apply ``read_rows`` to each workbook in ``files``. A corrupt file's output ends with a ``problem`` row."""

    def read_file(file: Mapping) -> Iterator[dict]:
        file_metadata = {"file_id": file["file_id"], "file_name": file["file_name"]}
        with open_file(file) as content:
            try:
                yield from (
                    file_metadata | row for row in read_rows(Workbook(content), file)
                )
            except CORRUPT_FILE_ERRORS as error:
                yield file_metadata | {"problem": f"{type(error).__name__}: {error}"}

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_files = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        rows = (row for file in input_files for row in read_file(file))
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _ROW_SCHEMA)

    return files.mapInArrow(unpack_partition, from_arrow_schema(_ROW_SCHEMA))


def _get_part_indices(
    workbook: Workbook, all_sheets: bool, max_string_bytes: int
) -> range:
    sheet_count = len(workbook.sheets if all_sheets else workbook.sheets[:1])
    return range(
        _STRINGS_TAB if workbook.string_bytes > max_string_bytes else 0, sheet_count
    )


def _read_part_rows(
    workbook: Workbook, tab: int, max_string_bytes: int
) -> Iterator[dict]:
    if tab == _STRINGS_TAB:
        yield from (
            {"number": index, "string": text} for index, text in workbook.strings()
        )
        return
    rows = workbook.rows(tab)
    if not (header_row := next(rows, None)):
        return
    if workbook.string_bytes > max_string_bytes:
        strings = workbook.some_strings(
            {int(text) for text, kind in zip(*header_row) if kind == SHARED}
        )
    else:
        strings = dict(workbook.strings())
        rows = map(partial(_resolve_shared_strings, strings), rows)
    sheet = {"tab": tab, "header": _resolve_shared_strings(strings, header_row)[0]}
    yield sheet
    for index, (cells, kinds) in enumerate(rows):
        yield {**sheet, "number": index, "cells": cells, "kinds": kinds}


def _resolve_shared_strings(strings: Mapping[int, str], row: Row) -> Row:
    return [
        strings[int(text)] if kind == SHARED else text for text, kind in zip(*row)
    ], row[1].replace(SHARED, TEXT)


def _finalize_unpacked_rows(unpacked: DataFrame) -> DataFrame:
    """Resolve the remaining shared string references, and reduce each corrupt file to a single error row."""
    is_unresolved = col("kinds").contains(SHARED).eqNullSafe(True)
    rows, needs_join, error_count = materialize_with(
        unpacked, bool_or(is_unresolved | col("string").isNotNull()), count("problem")
    )
    if needs_join:
        resolved_rows = _join_shared_strings(
            rows.where(is_unresolved), rows.where("string IS NOT NULL")
        )
        rows = rows.where(~is_unresolved & col("string").isNull()).unionByName(
            materialize(resolved_rows)
        )
    if needs_join or error_count:
        errors = (
            rows.dropna(subset="problem")
            .groupBy("file_id", "file_name")
            .agg(F.min("problem").alias("problem"))
        )
        valid_rows = join_summary(
            rows, errors.select("file_id"), "file_id", "left_anti"
        )
        rows = valid_rows.unionByName(errors, allowMissingColumns=True)
    return rows.drop("number", "string")


def _join_shared_strings(rows: DataFrame, strings: DataFrame) -> DataFrame:
    cells = rows.select(
        *_ROW_KEY, "kinds", posexplode("cells").alias("place", "reference")
    )
    references = cells.where(substr("kinds", col("place") + 1, lit(1)) == SHARED)
    string_lookup = strings.selectExpr(
        "file_id", "string(number) AS reference", "string"
    )
    strings_by_row = (
        join_summary(references, string_lookup, ["file_id", "reference"])
        .groupBy(*_ROW_KEY)
        .agg(map_from_entries(collect_list(struct("place", "string"))).alias("texts"))
    )
    resolved_columns = {
        "cells": transform(
            "cells", lambda text, place: coalesce(col("texts")[place], text)
        ),
        "kinds": translate("kinds", SHARED, TEXT),
        "problem": when(
            exists(map_values("texts"), isnull),
            "a cell refers to a string that is absent",
        ),
    }
    return (
        rows.join(strings_by_row, _ROW_KEY).withColumns(resolved_columns).drop("texts")
    )
