import csv
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackledger.errors import SchemaError
from rackledger.session import create_small_dataframe
from rackledger.sources.delimited import LINES_PER_BLOCK, parse_delimited_records
from rackledger.sources.folders import read_master_sheet
from rackledger.sources.landing import Landing
from rackledger.sources.resources import pivot_attributes
from rackledger.sources.scans import VIEW_PAGING, Scans
from rackledger.sources.workbooks import (
    unpack_workbooks,
    find_unreadable_workbooks,
    extract_workbook_records,
)
from tests.brute_force import parse_delimited
from tests.comparing import assert_same_rows, records, to_sorted_tuples
from tests.landing_builder import build_workbook

CSV_FRAGMENTS = ["a", "é🙂", " ", ",", ";", '"', '""', "\n", "\r\n", "\\"]


def read_documents(spark, texts, separator=","):
    return parse_delimited_records(
        create_small_dataframe(spark, enumerate(texts), "id int, text string"),
        "text",
        separator,
    )


@settings(max_examples=6)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=25).map("".join),
        min_size=60,
        max_size=100,
    ),
    separator=st.sampled_from(",;"),
)
def test_delimited_parsing_matches_csv_module(spark, texts, separator):
    documents = [
        (doc_id, *parse_delimited(text, separator)) for doc_id, text in enumerate(texts)
    ]
    expected = [
        (doc_id, header, [cell or None for cell in row])
        for doc_id, header, rows in documents
        for row in rows
    ]
    assert_same_rows(read_documents(spark, texts, separator), expected)


def test_long_documents_and_cells_are_not_truncated(spark):
    rows = [[str(number)] for number in range(3 * LINES_PER_BLOCK)] + [
        ['"a",\n' * 50_000]
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["name"], *rows])
    assert sorted(
        row["cells"] for row in records(read_documents(spark, [buffer.getvalue()]))
    ) == sorted(rows)


def test_scan_stops_at_first_empty_or_missing_page(spark, landing):
    pages = {
        1: [(0, ["old"]), (0, ["a"]), (1, []), (2, ["past the end"])],
        2: [(0, ["b"]), (2, ["past a gap"])],
    }
    for site_id, responses in pages.items():
        for page_no, names in responses:
            landing.add(
                "view_pages",
                site_id=site_id,
                view_name="v",
                page_no=page_no,
                body={"data": names},
            )
    landing.add(
        "view_pages",
        site_id=2,
        view_name="v",
        page_no=1,
        http_status=503,
        body={"data": []},
    )
    scans = Scans.read(Landing(spark, landing.write()), VIEW_PAGING)
    assert to_sorted_tuples(scans.records().select("site_id", "record")) == [
        (1, "a"),
        (2, "b"),
    ]
    assert to_sorted_tuples(scans.extents) == [(1, "v", 2, True), (2, "v", 1, False)]


def test_malformed_response_body_is_not_treated_as_last_page(spark, landing):
    # These response bodies are intentionally malformed.
    for site_id, suffix in enumerate(
        ['],"x":[1', '],"closed":true}', "]}", ",{}", ',{}],"x":[1', ","]
    ):
        landing.add(
            "view_pages", site_id=site_id, view_name="v", body='{"data":[]}' + suffix
        )
    assert (
        Scans.read(Landing(spark, landing.write()), VIEW_PAGING).broken().count() == 6
    )


def test_pivot_keeps_last_entry_and_prefers_metrics_over_properties(spark, landing):
    for resource_id in ("sampled", "unsampled", "unmeasured"):
        landing.properties(
            resource_id, [("name", "first"), ("name", "last"), ("cpu.use", "1")]
        )
    landing.stats("sampled", [("cpu.use", [2.0]), ("cpu.use", [7.5, "x"])])
    landing.stats("unsampled", {"cpu.use": []})
    responses_df = Landing(spark, landing.write()).table("resource_replies")
    pivoted_df = pivot_attributes(responses_df, ["name", "absent"], ["cpu.use"]).drop(
        "run_date"
    )
    expected = [
        ("sampled", "last", None, 7.5),
        ("unmeasured", "last", None, 1.0),
        ("unsampled", "last", None, None),
    ]
    assert to_sorted_tuples(pivoted_df) == expected


def test_workbook_cells_preserve_position_and_type(spark):
    content = build_workbook(
        [["a", "b", "c", "d"], [12.0, None, True, "N/A"], [12.10, "text"]], [["z"], [1]]
    )
    workbooks_df = create_small_dataframe(
        spark,
        [(1, "book", content)],
        "file_id bigint, file_name string, file_bytes binary",
    )
    first_sheet_df = extract_workbook_records(
        unpack_workbooks(workbooks_df, all_sheets=False)
    ).select("cells", "kinds")
    assert to_sorted_tuples(first_sheet_df) == [
        (["12", None, "true", None], "ntbt"),
        (["12.1", "text"], "nt"),
    ]


def test_corrupt_workbooks_do_not_fail_the_job(spark):
    content = build_workbook([["a"], [1], ["text"]], shared_strings=True)
    # Overwrite one byte in each copy to simulate corruption.
    copies = [
        (offset, "book", content[:offset] + b"\xff" + content[offset + 1 :])
        for offset in range(len(content))
    ]
    workbooks_df = unpack_workbooks(
        create_small_dataframe(
            spark, copies, "file_id bigint, file_name string, file_bytes binary"
        ),
        True,
    )
    assert (
        0
        < find_unreadable_workbooks(workbooks_df).count()
        == len(copies) - extract_workbook_records(workbooks_df).count() / 2
    )


def test_master_sheet_with_missing_column_raises_schema_error(spark, tmp_path):
    (tmp_path / "master.xlsx").write_bytes(
        build_workbook([["Path", "APP-ID"], ["/a", "APP-1"]])
    )
    with pytest.raises(SchemaError, match="Frame Name"):
        read_master_sheet(spark, str(tmp_path), "nas_master")


def test_landing_table_must_exist_and_match_declared_schema(spark, tmp_path):
    pq.write_table(
        pa.table({"share_path": ["/a"], "app_id": [1]}), tmp_path / "nas_master.parquet"
    )
    with pytest.raises(SchemaError, match="app_id:string, frame_name:string"):
        Landing(spark, str(tmp_path)).check("nas_master")
    with pytest.raises(SchemaError, match="absent"):
        Landing(spark, str(tmp_path)).check("san_master")
