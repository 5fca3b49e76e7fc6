"""Column expressions for self-describing records parsed from delimited text or worksheets.

Each record has ``header`` and ``cells`` arrays, with null for missing cells. Cells are looked up by exact
header name, so files that differ in column order or count can be unioned directly.
"""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    get,
    lit,
    map_from_entries,
    reverse,
    sort_array,
    struct,
    transform,
    when,
)

from rackledger.functions.arrays import deduplicate_by_name
from rackledger.functions.dates import parse_time
from rackledger.functions.numbers import is_number, to_double, to_integer
from rackledger.sources.open_records import OpenSchema

# Columns that hold a record's raw data. Only workbook records have "kinds".
RAW_COLUMNS = ("header", "cells", "kinds")

# Maps a cell index to the text to store and a flag for whether the cell is a timestamp.
CellText = Callable[[Column], tuple[Column, Column]]

# Strings treated as null in exports and workbooks, in addition to the empty string.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def nullify_missing(cells: Column) -> Column:
    """Replace empty strings and :data:`MISSING_MARKERS` in ``cells`` with null."""
    null_markers = lit(["", *MISSING_MARKERS])
    return transform(
        cells, lambda text: when(~array_contains(null_markers, text), text)
    )


def cell_position(name: str) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or -1 if it is absent."""
    return array_position("header", name).cast("int") - 1


def cell(name: str) -> Column:
    """Return the cell text for a header name, or null if the column or its value is missing."""
    return get("cells", cell_position(name))


def number_cell(name: str) -> Column:
    return to_double(cell(name))


def integer_cell(name: str) -> Column:
    return to_integer(cell(name))


def time_cell(name: str) -> Column:
    return parse_time(cell(name))


class CellSpec(NamedTuple):
    """A column's source header name and the function that parses its cells."""

    header_name: str
    read: Callable[[str], Column] = cell


def read_cells(layout: Mapping[str, CellSpec], *names: str) -> list[Column]:
    """Build expressions for the named columns in ``layout``, or for all of them if no names are given."""
    return [
        layout[name].read(layout[name].header_name).alias(name)
        for name in names or layout
    ]


def missing_header_names(required: Iterable[str]) -> Column:
    """Return the required names missing from ``header`` as a sorted, comma-separated string."""
    return array_join(
        array_except(lit(sorted(required)).cast("array<string>"), "header"), ","
    )


def as_written(place: Column) -> tuple[Column, Column]:
    """Return the raw text at index ``place``. This is the :data:`CellText` for delimited text.

    Delimited text has no cell formats, so the timestamp flag is always false.
    """
    return get("cells", place), lit(False)


def cells_by_name(get_cell_text: CellText = as_written) -> Column:
    """Map non-empty header names to their non-null cells, sorted by name. Duplicate names use the first column."""

    def build_entry(name: Column, place: Column) -> Column:
        is_valid = (
            (name != "")
            & (array_position("header", name) == place + 1)
            & get("cells", place).isNotNull()
        )
        return when(is_valid, struct(name, get_cell_text(place)[0]))

    return map_from_entries(sort_array(array_compact(transform("header", build_entry))))


def infer_typed_cells(
    get_cell_text: CellText = as_written, exclude: Iterable[str] = ()
) -> Column:
    """Build typed cells for :class:`OpenSchema`, skipping names in ``exclude``. Duplicate names use the first column.

    A non-null cell gets the first matching type: timestamp (if flagged by ``get_cell_text``), 64-bit integer, decimal,
    boolean (case-insensitive) or text.
    """

    def build_entry(name: Column, place: Column) -> Column:
        text, is_time = get_cell_text(place)
        kind = (
            when(get("cells", place).isNull(), "null")
            .when(is_time, "time")
            .otherwise(_infer_text_kind(get("cells", place)))
        )
        return when(
            ~name.isin("", *exclude), struct(name.alias("name"), kind, text, lit(False))
        )

    first_by_name = reverse(
        deduplicate_by_name(reverse(array_compact(transform("header", build_entry))))
    )
    return first_by_name.cast(
        "array<struct<column_name string, kind string, text string, nested boolean>>"
    )


def with_other_cells(
    df: DataFrame,
    layout: Mapping[str, CellSpec],
    get_cell_text: CellText = as_written,
    required: Iterable[str] = (),
) -> DataFrame:
    """Replace ``header`` and ``cells`` with columns for the cells not in ``layout``, using :func:`infer_typed_cells`.

    A header that lacks any of the ``required`` names is probably a data row. That file's cells are kept, but are
    excluded from schema inference and so add no columns.
    """
    cells = infer_typed_cells(
        get_cell_text, [spec.header_name for spec in layout.values()]
    )
    passthrough_cols = [name for name in df.columns if name not in RAW_COLUMNS]
    typed_df = df.select(*passthrough_cols, "header", cells.alias("cells"))
    return OpenSchema.of(typed_df.filter(missing_header_names(required) == "")).spread(
        typed_df.drop("header")
    )


def _infer_text_kind(text: Column) -> Column:
    num_kind = when(to_integer(text).isNotNull(), "integer").otherwise("decimal")
    return (
        when(is_number(text), num_kind)
        .when(text.rlike(r"(?i)\A(?:true|false)\z"), "boolean")
        .otherwise("text")
    )
