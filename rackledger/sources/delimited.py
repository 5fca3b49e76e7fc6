"""Parse entire delimited documents stored in a string column, each with its own header.

Spark's CSV reader matches columns across files by position, and ``from_csv`` parses only one record,
so documents are split into lines and cells with regular expressions. The patterns never backtrack.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    size,
    split,
    when,
    zip_with,
)

from rackledger.operators.rows import with_expensive_column
from rackledger.sources.cells import nullify_missing

LINES_PER_BLOCK = 1000

# Field separator for each export kind.
EXPORT_SEPARATORS = {"nas": ",", "clients": ";"}


def split_documents(documents: DataFrame, text_col: str, separator: str) -> DataFrame:
    """Replace ``text_col`` with the document's ``header`` cells and its remaining non-empty ``lines``."""
    cell_regex = _cell_pattern(separator)
    line_regex = (
        rf"(?!\A\uFEFF|\r?\n|\z){cell_regex}(?:{re.escape(separator)}{cell_regex})*+"
    )
    header = split_cells(regexp_substr(text_col, lit(line_regex)), separator)
    lines = regexp_extract_all(text_col, lit(line_regex), 0)
    return (
        documents.withColumns(
            {"header": coalesce(header, array()), "lines": coalesce(lines, array())}
        )
        .withColumn("lines", expr("slice(lines, 2, size(lines))"))
        .drop(text_col)
    )


def parse_delimited_records(
    documents: DataFrame,
    text_col: str,
    separator: str = ",",
    drop_header_rows: bool = False,
) -> DataFrame:
    """Return one row per record, with the document's other columns, its ``header`` and the record's ``cells``.

    Document sizes vary widely, so lines are repartitioned in blocks before cells are parsed to avoid skew.
    ``drop_header_rows`` removes records that repeat the header, as found in concatenated exports.
    """
    other_cols = [name for name in documents.columns if name != text_col]
    blocks = split_documents(documents, text_col, separator).selectExpr(
        *other_cols,
        "header",
        f"""posexplode(transform(sequence(0, greatest(size(lines) - 1, 0), {LINES_PER_BLOCK}),
                                 skipped -> slice(lines, skipped + 1, {LINES_PER_BLOCK})))
            AS (block_no, lines)""",
    )
    lines = blocks.repartition(*other_cols, "block_no").selectExpr(
        *other_cols, "header", "explode(lines) AS line"
    )
    return parse_lines(lines, separator, drop_header_rows)


def parse_lines(lines: DataFrame, separator: str, drop_header_rows: bool) -> DataFrame:
    """Replace each ``line`` with its parsed ``cells``, optionally dropping lines that repeat the ``header``."""
    cells = split_cells(col("line"), separator)
    if drop_header_rows:
        lines = lines.filter(F.slice(cells, 1, size("header")) != col("header"))
    return with_expensive_column(lines, "cells", nullify_missing(cells)).drop("line")


def parse_export_records(
    files: DataFrame, kind: str, drop_header_rows: bool = False
) -> DataFrame:
    """Parse export files of the given kind with :func:`parse_delimited_records`, keeping their ``file_id``."""
    documents = files.filter(col("export_kind") == kind).select("file_id", "file_text")
    return parse_delimited_records(
        documents, "file_text", EXPORT_SEPARATORS[kind], drop_header_rows
    )


def summarize_exports(files: DataFrame, kind: str) -> DataFrame:
    """Return the ``readable`` flag, ``records`` count and ``header`` for each export file of the given kind."""
    documents = files.filter(col("export_kind") == kind).selectExpr(
        "file_id",
        "file_name",
        "coalesce(file_text != '', false) AS readable",
        "file_text",
    )
    return split_documents(documents, "file_text", EXPORT_SEPARATORS[kind]).selectExpr(
        "file_id", "file_name", "readable", "bigint(size(lines)) AS records", "header"
    )


def split_cells(line: Column, separator: str) -> Column:
    """Split a line into cells, unquoting values and preserving whitespace."""
    pattern = lit(re.escape(separator) + _cell_pattern(separator))
    prefixed_line = concat(lit(separator), line)
    unquoted = zip_with(
        regexp_extract_all(prefixed_line, pattern, 1),
        regexp_extract_all(prefixed_line, pattern, 2),
        lambda quoted, plain: concat(replace(quoted, lit('""'), lit('"')), plain),
    )
    return when(line.contains('"'), unquoted).otherwise(
        split(line, re.escape(separator))
    )


def ends_within_quotes(line: Column, separator: str) -> Column:
    """Check whether a line ends inside a quoted cell, meaning that the record continues on the next line."""
    closed_cell_regex = (
        rf'(?:"(?:[^"]++|"")*+"|(?!"))[^{re.escape(separator)}]*+{re.escape(separator)}'
    )
    return line.contains('"') & line.rlike(
        rf'\A(?:{closed_cell_regex})*+"(?:[^"]++|"")*+\z'
    )


def _cell_pattern(separator: str) -> str:
    # An opening quote is only recognized at the start of a cell. Anything after the closing quote is plain text.
    quoted = r'(?:"((?:[^"]++|"")*+)"?+)?+'
    plain = rf"((?:[^{re.escape(separator)}\r\n]++|\r(?!\n))*+)"
    return quoted + plain
