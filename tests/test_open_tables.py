"""Tests for loading sources that have no declared schema."""

from datetime import datetime
from rackledger.loaders.open_tables import stored_view_table, typed_file_tables
from rackledger.operators.ordered import with_row_number
from rackledger.sinks.warehouse import Warehouse
from tests.comparing import assert_same_rows, settings
from tests.landing_builder import build_workbook


def test_infers_type_for_every_column_of_wide_source(spark, landing, target):
    record = {f"f{i}": i for i in range(1003)}
    landing.view("view_wide", [record])
    landing.export("nas", ",".join(record) + "\n" + ",".join(map(str, record.values())))
    source = landing.write()
    expected_dtypes = [(name, "bigint") for name in record]
    for job, table in [
        (stored_view_table, "view_wide"),
        (typed_file_tables, "typed_nas"),
    ]:
        assert_same_rows(
            job(spark, source, target).select("column_name", "stored_type"),
            expected_dtypes,
        )
        stored_df = Warehouse(spark, target).table(table).read()
        assert stored_df.dtypes[:1003] == expected_dtypes and stored_df.first()[
            :1004
        ] == (*record.values(), None)


def test_view_is_profiled_from_its_stored_table(spark, landing, target):
    record = {"Owner": {"Team": None}, "Site_ID": "own", "v1.2": 1}
    landing.view(
        "view_licences",
        [record, record, {"v1.2": 1.0, "SITE_id": "twin", "Seats": [1], "": True}],
    )
    landing.view("view_empty", [])
    Warehouse(spark, target).table("view_empty").replace(spark.range(3))
    profile_df = stored_view_table(spark, landing.write(), target)
    expected = [
        ("Site_ID", 1, "string", 3, 2, 1),
        ("v1.2", 2, "double", 3, 3, 1),
        ("Owner.Team", 3, "string", 3, 0, 0),
        ("Seats", 4, "string", 3, 1, 1),
        ("", 5, "boolean", 3, 1, 1),
    ]
    assert_same_rows(profile_df, [("view_licences", *row) for row in expected])
    assert Warehouse(spark, target).table("view_empty").row_count() == 3


def test_file_columns_use_first_type_compatible_with_all_values(spark, landing, target):
    landing.export(
        "nas",
        f"Whole,Huge,Flag,Blank,Whole,\n 007 ,{2**63},TRUE,N/A,x,y\n+1,0,false,,x,y",
    )
    landing.export("nas", "WHOLE,Late\nlots,1e1")
    landing.export("nas", "Above nothing")
    landing.export("clients", None)
    purchased_at = datetime(2025, 3, 9, 2, 30)
    sheets = [
        ["Bought", "Mixed", "Size"],
        [purchased_at, purchased_at, 2],
        [None, 5, "0.5"],
    ], [["size"], [1]]
    landing.add("lifecycle_books", file_bytes=build_workbook(*sheets))
    landing.add("storage_books", file_bytes=b"no workbook")
    expected = [
        ("nas", "Whole", "bigint", 3, 2, 8.0, None),
        ("nas", "Huge", "double", 3, 2, 2.0**63, None),
        ("nas", "Flag", "boolean", 3, 2, None, None),
        ("nas", "Blank", "string", 3, 0, None, 0),
        ("nas", "Late", "double", 3, 1, 10.0, None),
        ("lifecycle", "Bought", "timestamp_ntz", 3, 1, None, None),
        ("lifecycle", "Mixed", "string", 3, 2, None, 20),
        ("lifecycle", "Size", "double", 3, 2, 2.5, None),
    ]
    assert_same_rows(typed_file_tables(spark, landing.write(), target), expected)
    for kind in ("clients", "storage"):
        assert (
            Warehouse(spark, target)
            .finding(f"typed_{kind}_unreadable_files")
            .row_count()
            == 1
        )


def test_row_numbers_are_consecutive_when_key_spans_partitions(spark):
    df = spark.range(1000).selectExpr("if(id < 900, NULL, 'few') AS key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_df = with_row_number(df, ["key"], ["id"], "place")
        assert_same_rows(actual_df, df.selectExpr("*", "id % 900 + 1"))
