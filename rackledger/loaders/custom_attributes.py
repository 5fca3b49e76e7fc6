"""A wide report of caller-specified resource attributes, for extending the inventories without code changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rackledger.errors import LoadError
from rackledger.loaders.scan_check import validate_scans
from rackledger.operators.columns import column
from rackledger.operators.pivots import PivotAttribute, pivot_values
from rackledger.scratch import scratch_scope
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing
from rackledger.sources.resources import (
    RESOURCE_RUN_KEYS,
    extract_listed_resources,
    merge_attributes,
    build_resource_maps,
)
from rackledger.sources.scans import RESOURCE_PAGING, Scans

DEFAULT_COLUMNS = {
    "resource_name": ("config|name", "text"),
    "firmware": ("config|firmware", "text"),
    "bios_version": ("hardware|biosVersion", "text"),
    "annotation": ("config|annotation", "text"),
    "powered_on": ("sys|poweredOn", "number"),
    "cpu_usage": ("cpu|usage_average", "number"),
    "sockets": ("cpu|numCpuSockets", "number"),
    "memory_kb": ("config|hardware|memoryKB", "number"),
}

_KEYS = ("run_date", "resource_kind", "resource_id")


def custom_attribute_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    columns: Mapping[str, Sequence[str]] = DEFAULT_COLUMNS,
    name: str = "custom_attribute_report",
    strict: bool = False,
) -> DataFrame:
    """Load the table ``name`` with one row per run and listed resource of any kind, and one column per attribute.

    ``columns`` maps each output column, in order, to its exact attribute name and its type, ``text`` or ``number``.
    Values are not converted or rounded. A metric takes precedence over a property with the same name and has no text
    value.
    """
    if unknown_types := sorted(
        {value_type for _, value_type in columns.values()} - {"text", "number"}
    ):
        raise LoadError(f"a column is text or number, not {', '.join(unknown_types)}")
    if len({alias.lower() for alias in (*_KEYS, *columns)}) < len(_KEYS) + len(columns):
        raise LoadError(
            f"column names must differ, ignoring case, from each other and from {', '.join(_KEYS)}"
        )
    landing = Landing(spark, source)
    warehouse = Warehouse(spark, target, guarded=strict)
    attributes = {
        alias: PivotAttribute(attribute, f"value_{value_type}")
        for alias, (attribute, value_type) in columns.items()
    }
    attribute_names = [attribute.name for attribute in attributes.values()]
    with scratch_scope():
        scans = validate_scans(
            Scans.read(landing, RESOURCE_PAGING), warehouse, name, strict
        )
        resources = extract_listed_resources(
            scans.records(), "resource_kind"
        ).distinct()
        values = merge_attributes(
            build_resource_maps(landing.payloads("resource_replies"), attribute_names)
        )
        pivoted = resources.join(
            pivot_values(resources.select(*RESOURCE_RUN_KEYS), values, attributes),
            list(RESOURCE_RUN_KEYS),
        )
        return warehouse.table(name).replace(
            pivoted.select(*_KEYS, *map(column, columns))
        )
