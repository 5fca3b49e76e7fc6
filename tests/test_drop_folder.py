"""Tests for reading files directly from a drop folder. All content and corruption is synthetic."""

import csv
import io
import json
import random
import tracemalloc
import zipfile
from datetime import datetime

import pytest

from rackledger.errors import LoadError
from rackledger.loaders.drop_folder import drop_folder_load
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing
from rackledger.sources.workbooks import (
    scan_workbooks,
    unpack_workbooks,
    find_unreadable_workbooks,
    extract_workbook_records,
)
from rackledger.sources.xlsx import Workbook
from tests.comparing import assert_same_rows, records, to_sorted_tuples
from tests.landing_builder import build_workbook

FILE_NUMBER_EXPR = "bigint(substring_index({}, '/', -1))"


def drop(folder, files) -> str:
    for name, content in dict(files).items():
        (folder / str(name)).parent.mkdir(parents=True, exist_ok=True)
        (folder / str(name)).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def modify_zip_part(content: bytes, part: str, transform) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source_zip, zipfile.ZipFile(
        buffer, "w"
    ) as output_zip:
        for name in source_zip.namelist():
            output_zip.writestr(
                name,
                (
                    transform(source_zip.read(name))
                    if name.endswith(part)
                    else source_zip.read(name)
                ),
            )
    return buffer.getvalue()


@pytest.mark.parametrize("string_bytes", [0, 10**6])
def test_workbooks_read_from_files_match_landed_workbooks(
    spark, sample, tmp_path, string_bytes
):
    landed_df = (
        Landing(spark, sample).table("storage_books").filter("file_bytes IS NOT NULL")
    )
    path = drop(
        tmp_path / "a name with spaces, 100%",
        to_sorted_tuples(landed_df.select("file_id", "file_bytes")),
    )
    scanned_df = scan_workbooks(spark, path, True, string_bytes)
    unpacked_df = unpack_workbooks(landed_df, True)
    with_file_id_df = scanned_df.selectExpr(
        f"{FILE_NUMBER_EXPR.format('file_name')} AS file_id", *scanned_df.columns[1:]
    )
    assert_same_rows(
        extract_workbook_records(with_file_id_df), extract_workbook_records(unpacked_df)
    )
    assert_same_rows(
        *(
            find_unreadable_workbooks(df).select("file_id")
            for df in (with_file_id_df, unpacked_df)
        )
    )


@pytest.mark.parametrize("string_bytes", [0, 10**6])
def test_workbook_with_any_corrupt_part_yields_no_records(
    spark, tmp_path, string_bytes
):
    valid_workbook = build_workbook(
        [["a"], ["x"], [""]], [["b"], *[["y"]] * 5000], shared_strings=True
    )
    files = {
        1: valid_workbook,
        2: modify_zip_part(valid_workbook, "sheet1.xml", lambda sheet: sheet[:-40]),
        3: modify_zip_part(
            valid_workbook,
            "sheet1.xml",
            lambda sheet: sheet.replace(b"<v>5000</v>", b"<v>9999</v>"),
        ),
        4: modify_zip_part(
            valid_workbook, "sharedStrings.xml", lambda strings: strings[:-3]
        ),
        5: valid_workbook[:-30],
        6: b"PK",
    }
    workbooks_df = scan_workbooks(spark, drop(tmp_path, files), True, string_bytes)
    file_id_expr = FILE_NUMBER_EXPR.format("file_name")
    assert to_sorted_tuples(
        find_unreadable_workbooks(workbooks_df).selectExpr(file_id_expr)
    ) == [(2,), (3,), (4,), (5,), (6,)]
    records_df = extract_workbook_records(workbooks_df, "file_name").selectExpr(
        file_id_expr, "tab", "header", "cells", "kinds"
    )
    first_sheet_rows = [(1, 0, ["a"], ["x"], "t"), (1, 0, ["a"], [None], "t")]
    assert_same_rows(records_df, first_sheet_rows + [(1, 1, ["b"], ["y"], "t")] * 5000)


def test_sheet_is_streamed_with_bounded_memory():
    workbook = Workbook(
        io.BytesIO(
            build_workbook(
                [[i, f"text {i}"] for i in range(30_000)], shared_strings=True
            )
        )
    )
    tracemalloc.start()
    counts = sum(1 for _ in workbook.rows(0)), sum(1 for _ in workbook.strings())
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts == (30_000, 30_000) and peak_bytes < 1_000_000


def test_drop_folder_load_overwrites_records_table(spark, tmp_path, target):
    sheet = [
        ["When", "Flag", "Size"],
        [datetime(2025, 3, 9, 2, 30), True, 4.0],
        [None, "N/A"],
    ]
    files = {
        "piped/1.csv": 'b|a||b|é|Z\r\n1|"x\r\ny"|2|3|🙂|NA|beyond\nb|a\n\nNULL\nNULL',
        "piped/deeper/2.txt": "only|a|header",
        "piped/3.csv": "",
        "piped/4.csv": b"a\n1\n\xff\xfe",
        "books/5.xlsx": build_workbook([], sheet, shared_strings=True),
        "books/6.xlsx": "no workbook",
        "unlisted/7.csv": "a\n1",
        "books/8.xlsx": "",
        "piped/.9.csv": "a\n1",
    }
    folder = drop(tmp_path / "drop", files)
    formats = {"piped": "|", "books": "xlsx", "absent": ","}
    drop_folder_load(spark, folder, target, {"unlisted": ","})
    expected = [
        ("piped", 1, None, {"a": "x\r\ny", "b": "1", "é": "🙂"}),
        ("piped", 1, None, {"a": "a", "b": "b"}),
        *[("piped", 1, None, {})] * 2,
        ("books", 5, 2, {"Flag": "true", "Size": "4", "When": "2025-03-09 02:30:00"}),
        ("books", 5, 2, {}),
    ]
    assert_same_rows(
        drop_folder_load(spark, folder, target, formats),
        [
            (*metadata, json.dumps(cells, ensure_ascii=False, separators=",:"))
            for *metadata, cells in expected
        ],
    )
    unreadable_df = (
        Warehouse(spark, target).finding("dropped_records_unreadable_files").read()
    )
    assert to_sorted_tuples(unreadable_df.select("file_kind", "file_id")) == [
        ("books", 6),
        ("books", 8),
        ("piped", 3),
        ("piped", 4),
    ]


def test_accepts_empty_folders_and_rejects_missing_folder_or_invalid_format(
    spark, tmp_path, target
):
    for kind in ("nas", "storage"):
        (tmp_path / kind).mkdir()
    assert drop_folder_load(spark, str(tmp_path), target).count() == 0
    with pytest.raises(LoadError, match="absent"):
        drop_folder_load(spark, str(tmp_path / "mistyped"), target)
    with pytest.raises(LoadError, match="neither"):
        drop_folder_load(spark, str(tmp_path), target, {"nas": "xls"})
