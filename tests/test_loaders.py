"""Tests for loader side effects: the tables they write and the findings they report."""

import json
from datetime import date, datetime

import pytest

from rackledger.audits.declared import declared_load_rejects
from rackledger.audits.fetches import paged_scan_audit, resource_fetch_outcomes
from rackledger.audits.views import view_cells
from rackledger.errors import IncompleteScanError, UnknownUnitError
from rackledger.loaders.assets import (
    application_assets,
    database_assets,
    hardware_assets,
)
from rackledger.loaders.inventory import get_latest_run_date, vm_inventory
from rackledger.loaders.inventory_columns import VMS
from rackledger.loaders.nas import nas_report
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing
from tests.comparing import records, to_sorted_tuples
from tests.landing_builder import NAS_HEADER, RUN_DATE


@pytest.fixture
def warehouse(spark, target) -> Warehouse:
    return Warehouse(spark, target)


def test_inventory_stores_latest_run_and_quarantines_invalid_rows(
    spark, landing, target, warehouse
):
    landing.listing("VirtualMachine", ["earlier"], run_date=date(2025, 3, 8))
    landing.listing("VirtualMachine", ["fits", "long", "long", "wordy", "unanswered"])
    landing.properties(
        "fits",
        {"summary|runtime|powerState": "🙂" * 50, "config|hardware|memoryKB": "NaN"},
    )
    landing.properties("long", {"summary|runtime|powerState": "p" * 51})
    landing.properties("wordy", {"config|hardware|memoryKB": "64 GB"})
    source = landing.write()
    assert (
        vm_inventory(spark, source, target).count()
        == warehouse.snapshot("vm_inventory").row_count()
        == 6
    )
    assert to_sorted_tuples(
        warehouse.table("vm_inventory").read().select("resource_id")
    ) == [("fits",), ("unanswered",)]
    quarantined_df = (
        warehouse.quarantine("vm_inventory")
        .read()
        .selectExpr("power_state", "rejects[0].reason")
    )
    assert to_sorted_tuples(quarantined_df) == [
        (None, "not_a_number"),
        ("p" * 51, "too_long"),
        ("p" * 51, "too_long"),
    ]
    declared_load_rejects(spark, source, target)
    assert warehouse.quarantine("vm_inventory_all_runs").row_count() == 2


def test_incomplete_scan_is_reported_and_fails_strict_load(
    spark, landing, target, warehouse
):
    landing.add(
        "resource_pages",
        resource_kind="VirtualMachine",
        body={"resourceList": [{"identifier": "a"}]},
    )
    source = landing.write()
    warehouse.table("vm_inventory").replace(spark.range(3))
    with pytest.raises(IncompleteScanError):
        vm_inventory(spark, source, target, strict=True)
    with pytest.raises(IncompleteScanError, match="lacks page 1"):
        paged_scan_audit(spark, source, strict=True)
    assert to_sorted_tuples(warehouse.finding("vm_inventory_broken_scans").read()) == [
        (1, RUN_DATE, "VirtualMachine", 1)
    ]
    assert warehouse.table("vm_inventory").row_count() == 3


def test_latest_run_is_found_when_first_identifier_is_on_later_page(spark, landing):
    landing.listing("VirtualMachine", ["a"], run_date=date(2025, 3, 8))
    for page_no, record in enumerate([{}, {"identifier": "a"}]):
        landing.add(
            "resource_pages",
            resource_kind="VirtualMachine",
            page_no=page_no,
            body={"resourceList": [record]},
        )
    assert get_latest_run_date(Landing(spark, landing.write()), VMS) == RUN_DATE


def test_retry_list_contains_failed_and_unanswered_requests(
    spark, landing, target, warehouse
):
    landing.listing("HostSystem", ["a", "b"])
    landing.properties("a", {})
    landing.stats("a", {})
    landing.properties("b", {}, http_status=429)
    resource_fetch_outcomes(spark, landing.write(), target)
    retries_df = (
        warehouse.table("resource_retry_list")
        .read()
        .select("resource_id", "endpoint", "outcome")
    )
    assert to_sorted_tuples(retries_df) == [
        ("b", "properties", "failed"),
        ("b", "stats", "unanswered"),
    ]


def test_view_is_stored_with_inferred_schema(spark, landing, target, warehouse):
    first_record = {
        "Owner": {"Team": "ops"},
        "Name": "a",
        "Size": 1,
        "Serial": 1,
        "CS_Installation_Date": "29/02/2020",
    }
    second_record = {
        "NAME": "twin",
        "Size": 2.5,
        "Serial": 2**70,
        "Ports": [1, "é"],
        "On": True,
        "Count": 2**40,
    }
    landing.view("view_itassets", [first_record, second_record, "no object", "{"])
    hardware_assets(spark, landing.write(), target)
    stored_df = warehouse.table("hardware_assets").read()
    assert stored_df.dtypes == [
        ("Name", "string"),
        ("Size", "double"),
        ("Serial", "string"),
        ("CS_Installation_Date", "timestamp_ntz"),
        ("Owner.Team", "string"),
        ("Ports", "string"),
        ("On", "boolean"),
        ("Count", "bigint"),
        ("other_fields", "string"),
        ("Assumed HW Expiration Date", "timestamp_ntz"),
        ("site_id", "bigint"),
    ]
    assert to_sorted_tuples(stored_df)[2:] == [
        (
            None,
            2.5,
            str(2**70),
            None,
            None,
            '[1,"é"]',
            True,
            2**40,
            '{"NAME":"twin"}',
            None,
            1,
        ),
        (
            "a",
            1.0,
            "1",
            datetime(2020, 2, 29),
            "ops",
            None,
            None,
            None,
            None,
            datetime(2025, 2, 28),
            1,
        ),
    ]
    assert to_sorted_tuples(
        warehouse.finding("hardware_assets_integers_stored_as_text").read()
    ) == [("Serial",)]


def test_high_cardinality_object_declared_as_map_is_not_flattened(
    spark, landing, target, warehouse
):
    assets = [
        {"Asset_ID": i, "Site_ID": "own", "In": {"Labels": {f"key{i}": {"é": "1"}}}}
        for i in range(4200)
    ]
    landing.view("view_database_assets", assets)
    assert database_assets(
        spark, landing.write(), target, maps=["In.Labels"]
    ).count() == len(assets)
    stored_df = warehouse.table("database_assets").read()
    assert stored_df.columns == [
        "Asset_ID",
        "Site_ID_2",
        "In.Labels",
        "other_fields",
        "DB_Version_Short",
        "site_id",
    ]
    assert to_sorted_tuples(stored_df) == [
        (i, "own", f'{{"key{i}":{{"é":"1"}}}}', None, None, 1) for i in range(4200)
    ]


def test_records_are_flattened_to_any_depth(spark, landing):
    record = {
        "text": '{"a": "1"}',
        "number": "1",
        "list": ['"', {"b": "\\"}],
        "empty": {},
    }
    for _ in range(200):
        record = {"in": record}
    landing.view("view_deep", [record])
    cells_df = view_cells(spark, landing.write()).select(
        "column_name", "value_kind", "value_text"
    )
    expected = [
        ("list", "array", r'["\"",{"b":"\\"}]'),
        ("number", "text", "1"),
        ("text", "text", '{"a": "1"}'),
    ]
    assert to_sorted_tuples(cells_df) == [
        ("in." * 200 + name, *rest) for name, *rest in expected
    ]


def test_view_loads_by_name_and_empty_view_does_not_overwrite_table(
    spark, landing, target, warehouse
):
    landing.view("view_licences", [{"Seats": 5}])
    loaded_df = application_assets(
        spark, landing.write(), target, view_name="view_licences"
    )
    landing.view("view_licences", [])
    assert application_assets(
        spark, landing.write(), target, view_name="view_licences"
    ).isEmpty()
    stored_records = records(warehouse.table("view_licences").read())
    assert (
        stored_records
        == records(loaded_df)
        == [{"Seats": 5, "other_fields": None, "site_id": 1}]
    )


def test_invalid_share_sizes_are_reported_and_unknown_unit_fails_strict_load(
    spark, landing, target, warehouse
):
    landing.export(
        "nas", NAS_HEADER.replace("Clients,Cluster", "Hosts") + "/a,lots,T,,"
    )
    nas_report(spark, landing.write(), target, strict=True)
    incomplete_files_df = warehouse.finding("nas_report_incomplete_files").read()
    assert to_sorted_tuples(incomplete_files_df.select("absent_columns")) == [
        ("Clients,Cluster",)
    ]
    landing.export("nas", NAS_HEADER + "/b,1,T,2,GB")
    with pytest.raises(UnknownUnitError, match="GB"):
        nas_report(spark, landing.write(), target, strict=True)
    assert to_sorted_tuples(
        warehouse.finding("nas_report_unreadable_sizes").read().drop("file_id")
    ) == [
        ("/a", "allocated_size", "not_a_number", "lots"),
        ("/b", "used_unit", "unknown_unit", "GB"),
    ]
    assert (
        warehouse.table("nas_report").row_count()
        == warehouse.snapshot("nas_report").row_count()
        == 1
    )
