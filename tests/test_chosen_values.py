"""Tests for extracting values by path or attribute name without a predefined schema."""

import pytest

from rackledger.errors import IncompleteScanError, LoadError
from rackledger.loaders.custom_attributes import custom_attribute_report
from rackledger.loaders.whole_records import RECORD_TABLE, view_path_values
from rackledger.operators.pivots import PivotAttribute, pivot_values
from rackledger.operators.variants import extract_path_values
from rackledger.session import create_small_dataframe
from rackledger.sinks.warehouse import Warehouse
from tests.comparing import (
    assert_same_rows,
    get_executed_plan,
    records,
    to_sorted_tuples,
)
from tests.landing_builder import RUN_DATE


def collect_values_by_path(values_df) -> dict:
    """Map each (record number, path) to its type and its scalar value or member count."""
    rows = records(values_df.drop("view_name", "site_id", "page_no"))
    return {
        (row.pop("record_no"), row.pop("path")): [
            value for value in row.values() if value is not None
        ]
        for row in rows
    }


def test_path_extraction_preserves_value_types(spark, landing, target):
    json_values = [
        "4",
        "4.0",
        "1e2",
        '"4"',
        str(-(2**63)),
        str(2**63),
        "0.1",
        "true",
        "null",
    ]
    json_values += ["[[], 1]", '{"a": 1, "a": 2}']
    json_records = [f'{{"v": 0, "v": {value}}}' for value in json_values] + [
        '{"V": 1}',
        "null",
        '"{\\"v\\": 1}"',
    ]
    landing.add(
        "view_pages", view_name="mixed", body=f'{{"data": [{", ".join(json_records)}]}}'
    )
    landing.view("catalog", [{"v": 1}])
    expected = [
        ["integer", 4],
        ["decimal", 4.0],
        ["decimal", 100.0],
        ["text", "4"],
        ["integer", -(2**63)],
        ["decimal", 2.0**63],
        ["decimal", 0.1],
        ["boolean", True],
        ["null"],
        ["array", 2],
        ["object", 1],
    ]
    expected_nested = {(9, "v[0]"): ["array", 0], (10, "v.a"): ["integer", 2]}
    values_df = view_path_values(
        spark, landing.write(), target, ["v", "v[0]", "v[2]", "v.a", "v.a.b"]
    )
    assert (
        collect_values_by_path(values_df)
        == {(record_no, "v"): value for record_no, value in enumerate(expected)}
        | expected_nested
    )
    assert to_sorted_tuples(
        Warehouse(spark, target).finding(f"{RECORD_TABLE}_broken_scans").read()
    ) == [(1, "mixed", 1)]
    with pytest.raises(IncompleteScanError):
        view_path_values(spark, landing.write(), target, strict=True)


def test_high_cardinality_keys_are_queryable_from_fixed_schema(spark, landing, target):
    assets = [
        {"Labels": {f"key.{i}-{key}": key for key in range(100)}} for i in range(1000)
    ]
    landing.view("labelled", assets)
    assert view_path_values(spark, landing.write(), target, []).isEmpty()
    stored_df = Warehouse(spark, target).table(RECORD_TABLE).read()
    values_df = extract_path_values(
        stored_df, "record", ["Labels['key.999-42']", "Labels['KEY.999-42']"]
    )
    assert collect_values_by_path(values_df) == {
        (999, "Labels['key.999-42']"): ["integer", 42]
    }
    assert len(stored_df.columns) == 5 and "Exchange" not in get_executed_plan(
        values_df
    )


def test_pivot_keeps_last_duplicate_and_returns_nulls_for_missing_values(spark):
    rows = [
        ("a", "size", "small", 1.0, 1),
        ("a", "size", "large", 2.0, 2),
        ("a", "Size", "twin", None, 3),
        ("a", "x.y", "set", None, 1),
        ("a", "x.y", None, None, 2),
        (None, "size", "keyless", None, None),
        ("unlisted", "size", "stray", None, 1),
    ]
    values_df = create_small_dataframe(
        spark,
        rows * 2,
        "id string, name string, value string, number double, place int",
    )
    entities_df = create_small_dataframe(
        spark, [("a",), ("a",), ("bare",), (None,)], "id string"
    )
    attributes = {name: PivotAttribute(name) for name in ("size", "x.y")}
    attributes |= {
        "twin": PivotAttribute("Size"),
        "tb": PivotAttribute("size", "number"),
        "never": PivotAttribute("absent", "number"),
    }
    pivoted_df = pivot_values(entities_df, values_df, attributes, ["place"])
    assert (
        pivoted_df.columns == ["id", *attributes]
        and dict(pivoted_df.dtypes)["never"] == "double"
    )
    expected = [
        ("a", "large", None, "twin", 2.0, None),
        ("bare", *[None] * 5),
        (None, "keyless", *[None] * 4),
    ]
    assert_same_rows(pivoted_df, expected)
    assert (
        get_executed_plan(pivot_values(entities_df, values_df, attributes)).count(
            "Exchange"
        )
        == 1
    )


def test_report_uses_caller_supplied_attributes(spark, landing, target):
    landing.listing("Datastore", ["d", "d", "silent"])
    landing.properties("d", [("free", "1"), ("free", "2.5"), ("used", "7")])
    landing.stats("d", {"used": [8]})
    columns = {
        "Used (GB)": ["used", "number"],
        "used": ["used", "text"],
        "free": ["free", "number"],
    }
    custom_attribute_report(spark, landing.write(), target, columns, "datastores")
    stored_df = Warehouse(spark, target).table("datastores").read()
    assert stored_df.columns[3:] == list(columns)
    assert to_sorted_tuples(stored_df) == [
        (RUN_DATE, "Datastore", "d", 8.0, None, 2.5),
        (RUN_DATE, "Datastore", "silent", None, None, None),
    ]
    for invalid_columns in ({"a": ["free", "date"]}, {"Run_Date": ["free", "text"]}):
        with pytest.raises(LoadError):
            custom_attribute_report(spark, landing.write(), target, invalid_columns)
