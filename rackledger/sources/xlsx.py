"""Streaming ``.xlsx`` cell reader for use inside a task. Only one row is in memory at a time."""

import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from decimal import Decimal
from itertools import islice
from typing import BinaryIO
from xml.etree.ElementTree import Element, ParseError, iterparse

# Cell type codes. A TIME cell is a serial day number formatted as a date or time. A SHARED cell holds an index into
# the workbook's shared string table.
TEXT = "t"
NUMBER = "n"
TIME = "d"
BOOLEAN = "b"
SHARED = "s"

# Exceptions raised when reading a corrupt file.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Built-in date format IDs, and a pattern matching the non-placeholder parts of a format code.
_DATE_FORMATS = ("14", "15", "16", "17", "22")
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')

_MAX_SHEET_COLUMNS = 16_384

Row = tuple[list[str | None], str]


class Workbook:
    """An open workbook, with its ``sheets`` in tab order and its shared string table size in ``string_bytes``."""

    def __init__(self, file: BinaryIO):
        self._archive = zipfile.ZipFile(file)
        self._strings = None
        self._dated = set()
        parts = {}
        for rel in self._elements("xl/_rels/workbook.xml.rels", "Relationship"):
            part = posixpath.normpath(
                posixpath.join("xl", rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.attrib["Id"]] = part
            if rel.attrib["Type"].endswith("/sharedStrings"):
                self._strings = self._archive.getinfo(part)
            elif (
                rel.attrib["Type"].endswith("/styles")
                and part in self._archive.namelist()
            ):
                self._dated = self._date_styles(part)
        self.string_bytes = self._strings.file_size if self._strings else 0
        self.sheets = [
            self._archive.getinfo(parts[rel_id])
            for sheet in self._elements("xl/workbook.xml", "sheet")
            for attribute, rel_id in sheet.attrib.items()
            if attribute.endswith("}id")
        ]

    def strings(self) -> Iterator[tuple[int, str]]:
        """Iterate over the shared string table as ``(index, text)`` pairs."""
        return enumerate(
            map(_read_rich_text, self._elements(self._strings, "si"))
            if self._strings
            else ()
        )

    def some_strings(self, indices: Collection[int]) -> dict[int, str]:
        """Return the :meth:`strings` at ``indices``, reading only up to the highest requested index."""
        entries = islice(self.strings(), max([0, *indices]) + 1)
        return {index: text for index, text in entries if index in indices}

    def rows(self, tab: int) -> Iterator[Row]:
        """Iterate over a sheet's non-empty rows as cell values and their one-letter type codes."""
        return filter(
            None, map(self._read_row, self._elements(self.sheets[tab], "row"))
        )

    def _date_styles(self, part: str) -> set[str]:
        """Return the indices of the cell styles that use a date format."""
        format_codes = {
            fmt.get("numFmtId"): fmt.get("formatCode", "")
            for fmt in self._elements(part, "numFmt")
        }
        custom_ids = (
            fmt_id
            for fmt_id, code in format_codes.items()
            if re.search("[dDyY]", _FORMAT_LITERALS.sub("", code))
        )
        date_format_ids = {*_DATE_FORMATS, *custom_ids}
        style_format_ids = [
            style.get("numFmtId")
            for cell_xfs in self._elements(part, "cellXfs")
            for style in cell_xfs
        ]
        return {
            str(index)
            for index, fmt_id in enumerate(style_format_ids)
            if fmt_id in date_format_ids
        }

    def _elements(self, part: str | zipfile.ZipInfo, tag: str) -> Iterator[Element]:
        tag_suffix, ancestors = "}" + tag, []
        with self._archive.open(part) as stream:
            for event, element in iterparse(stream, ("start", "end")):
                if event == "start":
                    ancestors.append(element)
                elif ancestors.pop().tag.endswith(tag_suffix):
                    yield element
                    ancestors[-1].remove(element)

    def _read_row(self, row: Element) -> Row | None:
        namespace, cells, kinds = row.tag.removesuffix("row"), [], ""
        for element in row.findall(namespace + "c"):
            skipped_columns = _column_number(element.get("r", "")) - 1 - len(cells)
            text, kind = _read_cell(element, namespace)
            cells += [None] * skipped_columns + [text]
            kinds += TEXT * skipped_columns + (
                TIME if kind == NUMBER and element.get("s") in self._dated else kind
            )
        return (cells, kinds) if any(text is not None for text in cells) else None


def _read_cell(element: Element, namespace: str) -> tuple[str | None, str]:
    cell_type = element.get("t", "n")
    value = element.findtext(namespace + "v")
    if cell_type == "inlineStr":
        return "".join(map(_read_rich_text, element.findall(namespace + "is"))), TEXT
    if not value:
        return None, TEXT
    if cell_type == "n":
        return format(Decimal(repr(float(value) + 0.0)).normalize(), "f"), NUMBER
    if cell_type == "b":
        return ("true" if value.strip() in ("1", "true") else "false"), BOOLEAN
    return (str(int(value)), SHARED) if cell_type == "s" else (value, TEXT)


def _read_rich_text(item: Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic hints."""
    if item.tag.endswith("}t"):
        return item.text or ""
    return "".join(
        _read_rich_text(child) for child in item if child.tag.endswith(("}t", "}r"))
    )


def _column_number(address: str) -> int:
    """Return the one-based column number of a cell address: 1 for A7, 28 for AB7, or 0 for an empty address."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    if number > _MAX_SHEET_COLUMNS:
        raise ValueError(f"{address} is no cell address")
    return number
