"""Loaders for the virtual machine and hypervisor host inventories."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, concat, lit, when

from rackledger.functions.numbers import is_number, to_double
from rackledger.loaders.inventory_columns import (
    HOSTS,
    VMS,
    InventorySpec,
    MetricColumn,
    NumberColumn,
    TextColumn,
)
from rackledger.loaders.scan_check import validate_scans
from rackledger.operators.columns import column
from rackledger.operators.joins import bloom_prefilter
from rackledger.operators.rows import (
    count_occurrences,
    split_into_batches,
    expand_batches,
    with_expensive_column,
)
from rackledger.session import write_with_metrics
from rackledger.sinks.warehouse import Warehouse
from rackledger.sinks.writers import rejects, too_long, write_declared
from rackledger.sources.landing import Landing
from rackledger.sources.resources import (
    RESOURCE_RUN_KEYS,
    extract_listed_resources,
    pivot_attributes,
)
from rackledger.sources.scans import RESOURCE_PAGING, Scans, extract_first_page_records


def vm_inventory(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the VM inventory: one wide row per listed VM and run, converted to reporting units."""
    return load_inventory(
        Landing(spark, source), Warehouse(spark, target, guarded=strict), VMS, strict
    )


def host_inventory(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the hypervisor host inventory: one wide row per listed host and run, stored for short hostname lookups."""
    return load_inventory(
        Landing(spark, source), Warehouse(spark, target, guarded=strict), HOSTS, strict
    )


def load_inventory(
    landing: Landing,
    warehouse: Warehouse,
    inventory: InventorySpec,
    strict: bool = False,
) -> DataFrame:
    """Snapshot and return the rows of all runs, and overwrite the inventory table with the latest run.

    Rows that violate a column's type or width are quarantined. With ``strict``, a broken scan in the latest run fails
    the load.
    """
    scans = Scans.read(landing, RESOURCE_PAGING, inventory.resource_kind)
    resources = extract_listed_resources(
        validate_scans(scans, warehouse, inventory.table, strict).records()
    )
    rows = build_inventory_rows(
        resources, landing.payloads("resource_replies"), inventory
    )
    write_snapshot = warehouse.snapshot(inventory.table).replace
    snapshot, latest_run_date = write_with_metrics(
        write_snapshot, rows, F.max("run_date").cast("string")
    )
    column_types = {"run_date": "date", "resource_id": "string"} | {
        spec.name: "string" if isinstance(spec, TextColumn) else "double"
        for spec in inventory.columns
    }
    latest_run = snapshot.filter(col("run_date") == lit(latest_run_date).cast("date"))
    write_declared(
        warehouse, inventory.table, latest_run, column_types, inventory.lookup_key
    )
    return snapshot.drop("rejects")


def build_inventory_rows(
    resources: DataFrame, responses: DataFrame, inventory: InventorySpec
) -> DataFrame:
    """Build one row per listed record, including duplicates, with a ``rejects`` array of invalid values."""
    # Both sides are aggregated by the join key, so the wide rows are shuffled once, before duplicates are restored.
    deduplicated = count_occurrences(resources, "_copies").join(
        _extract_attributes(resources, responses, inventory),
        list(RESOURCE_RUN_KEYS),
        "left",
    )
    attributes = expand_batches(split_into_batches(deduplicated, "_copies"), "_copies")
    invalid_numbers = {
        spec.name: _invalid_number_text(column(spec.attribute))
        for spec in inventory.columns
        if isinstance(spec, NumberColumn)
    }
    rows = attributes.select(
        *_build_output_columns(inventory),
        rejects(invalid_numbers, "not_a_number").alias("rejects")
    )
    # Prevent predicate pushdown on rejects. The filter would reference every column, and the optimizer's
    # constraint inference takes exponential time in the number of aliased columns that a filter references.
    return with_expensive_column(
        rows, "rejects", concat("rejects", too_long(inventory.widths))
    )


def read_inventory_rows(landing: Landing, inventory: InventorySpec) -> DataFrame:
    """Apply :func:`build_inventory_rows` to all landed runs without writing anything."""
    return build_inventory_rows(
        _read_listed_resources(landing, inventory),
        landing.payloads("resource_replies"),
        inventory,
    )


def read_rejected_rows(landing: Landing, inventory: InventorySpec) -> DataFrame:
    """Return the distinct rows from :func:`build_inventory_rows` with non-empty ``rejects``, across all landed runs."""
    resources = _read_listed_resources(landing, inventory).distinct()
    return build_inventory_rows(
        resources, landing.payloads("resource_replies"), inventory
    ).filter("size(rejects) > 0")


def read_all_runs(landing: Landing, inventory: InventorySpec) -> DataFrame:
    """Return one row per run and listed resource."""
    return _build_resource_rows(
        _read_listed_resources(landing, inventory),
        landing.payloads("resource_replies"),
        inventory,
    )


def read_runs_for_dates(
    landing: Landing, inventory: InventorySpec, dates: list[date | None]
) -> DataFrame:
    """Return one row per run and listed resource for the given dates, without decoding other runs."""
    responses = landing.payloads("resource_replies").filter(col("run_date").isin(dates))
    return _build_resource_rows(
        _read_listed_resources(landing, inventory, dates), responses, inventory
    )


def read_combined_inventories(
    landing: Landing,
    inventories: Sequence[InventorySpec],
    dates: list[date | None] | None = None,
) -> DataFrame:
    """Return the rows of :func:`read_all_runs` or :func:`read_runs_for_dates` for several kinds, unioned by name.

    Each row includes its ``resource_kind``. The responses are read and decoded once for all kinds.
    """
    kinds = [inventory.resource_kind for inventory in inventories]
    responses = landing.payloads("resource_replies")
    if dates is not None:
        responses = responses.filter(col("run_date").isin(dates))
    resources = extract_listed_resources(
        _read_listing_records(landing, kinds, dates), "resource_kind"
    ).distinct()
    column_specs = [spec for inventory in inventories for spec in inventory.columns]
    exprs_by_column = defaultdict(list)
    for kind, inventory in zip(kinds, inventories):
        for spec in inventory.columns:
            exprs_by_column[spec.name].append(
                when(col("resource_kind") == kind, _value(spec))
            )
    attributes = resources.join(
        _pivot_replies(responses, column_specs), list(RESOURCE_RUN_KEYS), "left"
    )
    output_columns = (
        coalesce(*exprs).alias(name) for name, exprs in exprs_by_column.items()
    )
    return attributes.select(*RESOURCE_RUN_KEYS, "resource_kind", *output_columns)


def read_latest_run(landing: Landing, inventory: InventorySpec) -> DataFrame:
    """Return one row per resource in the latest non-empty run."""
    return read_runs_for_dates(
        landing, inventory, [get_latest_run_date(landing, inventory)]
    )


def get_latest_run_date(landing: Landing, inventory: InventorySpec) -> date | None:
    """Return the date of the latest run that lists a resource of this kind, without decoding earlier runs."""
    pages = landing.table("resource_pages").filter(
        col("resource_kind") == inventory.resource_kind
    )
    for run_date in reversed(collect_run_dates(pages)):
        first_page_records = extract_first_page_records(
            pages.filter(col("run_date") == run_date), RESOURCE_PAGING
        )
        # Fast path: the first pages are almost always enough, and can be read without following pagination.
        if not extract_listed_resources(first_page_records).isEmpty():
            return run_date
        if not _read_listed_resources(landing, inventory, [run_date]).isEmpty():
            return run_date
    return None


def collect_run_dates(df: DataFrame) -> list[date]:
    """Collect the distinct run dates in ascending order."""
    return sorted(df.agg(collect_set("run_date")).first()[0])


def _read_listed_resources(
    landing: Landing, inventory: InventorySpec, dates: list[date | None] | None = None
) -> DataFrame:
    return extract_listed_resources(
        _read_listing_records(landing, [inventory.resource_kind], dates)
    )


def _read_listing_records(
    landing: Landing, kinds: list[str], dates: list[date | None] | None
) -> DataFrame:
    pages = landing.payloads("resource_pages").filter(col("resource_kind").isin(kinds))
    if dates is not None:
        pages = pages.filter(col("run_date").isin(dates))
    return Scans.of(pages, RESOURCE_PAGING).records()


def _build_resource_rows(
    resources: DataFrame, responses: DataFrame, inventory: InventorySpec
) -> DataFrame:
    # Both sides are aggregated by the join key, so the join has no hot keys and needs no extra shuffle.
    attributes = resources.distinct().join(
        _extract_attributes(resources, responses, inventory),
        list(RESOURCE_RUN_KEYS),
        "left",
    )
    return attributes.select(*_build_output_columns(inventory))


def _extract_attributes(
    resources: DataFrame, responses: DataFrame, inventory: InventorySpec
) -> DataFrame:
    if inventory.is_rare:
        responses = bloom_prefilter(responses, resources, "resource_id")
    return _pivot_replies(responses, inventory.columns)


def _pivot_replies(
    responses: DataFrame,
    column_specs: Sequence[TextColumn | NumberColumn | MetricColumn],
) -> DataFrame:
    properties, metrics = set(), set()
    for spec in column_specs:
        if isinstance(spec, MetricColumn):
            metrics.update(spec.attributes)
        else:
            properties.add(spec.attribute)
    return pivot_attributes(responses, sorted(properties), sorted(metrics))


def _build_output_columns(inventory: InventorySpec) -> list[Column | str]:
    return [
        *RESOURCE_RUN_KEYS,
        *(_value(spec).alias(spec.name) for spec in inventory.columns),
    ]


def _value(spec: TextColumn | NumberColumn | MetricColumn) -> Column:
    if isinstance(spec, MetricColumn):
        return spec.convert(*map(column, spec.attributes))
    text = column(spec.attribute)
    return spec.convert(to_double(text) if isinstance(spec, NumberColumn) else text)


def _invalid_number_text(text: Column) -> Column:
    # The monitoring service reports missing values as NaN.
    return when(~is_number(text) & (text != "NaN"), text)
