"""Loaders for the asset register views: applications, databases, middleware and hardware.

Views have no fixed schema, so each stored table contains the union of all record fields. The jobs return the
known fields, typed and with normalized column names, which is also what the analyses read. The ``maps``
parameter lists the JSON objects to treat as maps rather than structs, because their keys are data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, collect_set, count, from_json, get

from rackledger.functions.dates import add_years, parse_day_first
from rackledger.functions.payloads import compact_json
from rackledger.functions.text import host_from_text, short_version
from rackledger.loaders.scan_check import validate_scans
from rackledger.operators.columns import column, flatten_records, normalize_for_storage
from rackledger.scratch import materialize_with
from rackledger.session import create_small_dataframe
from rackledger.sinks.warehouse import Warehouse
from rackledger.sinks.writers import write_inferred
from rackledger.sources.landing import Landing
from rackledger.sources.open_records import OpenSchema, flatten_json_record
from rackledger.sources.scans import VIEW_PAGING, Scans

HARDWARE_LIFE_YEARS = 5

# Sort key for the records of a view.
RECORD_ORDER = ("site_id", "page_no", "record_no")


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from one field's string value. It replaces any field with the same name."""

    name: str
    field: str
    compute: Callable[[Column], Column]


@dataclass(frozen=True)
class AssetView:
    """An asset register view. ``arrays`` lists the ``known_fields`` that are kept as JSON strings."""

    name: str
    table: str
    known_fields: str = ""
    arrays: tuple[str, ...] = ()
    derived: tuple[DerivedColumn, ...] = ()


@dataclass(frozen=True)
class StoredView:
    """A view's raw ``records``, their inferred ``schema`` and the output ``rows``."""

    records: DataFrame
    schema: OpenSchema
    rows: DataFrame


def _estimate_expiry(installed: Column) -> Column:
    return add_years(parse_day_first(installed), HARDWARE_LIFE_YEARS)


_OWNER_FIELD_DDL = "Owner struct<Team string, Contact struct<Email string>>"

APPLICATIONS = AssetView(
    name="view_applications",
    table="application_assets",
    known_fields=f"App_ID string, App_Name string, Tier bigint, Active boolean, {_OWNER_FIELD_DDL}, Depends_On string",
    arrays=("Depends_On",),
)
DATABASES = AssetView(
    name="view_database_assets",
    table="database_assets",
    known_fields=(
        "Asset_ID bigint, DB_Name string, DB_Product string, DB_Version_Number string, Host_Name string, "
        f"App_ID string, Size_GB double, Clustered boolean, {_OWNER_FIELD_DDL}, Listeners string"
    ),
    arrays=("Listeners",),
    derived=(DerivedColumn("DB_Version_Short", "DB_Version_Number", short_version),),
)
MIDDLEWARE = AssetView(
    name="view_middleware_assets",
    table="middleware_assets",
    known_fields=(
        "Asset_ID bigint, SS_Name string, SS_Product string, SS_Version string, App_ID string, "
        f"{_OWNER_FIELD_DDL}, Ports string"
    ),
    arrays=("Ports",),
    derived=(DerivedColumn("SS_Name", "SS_Name", host_from_text),),
)
HARDWARE = AssetView(
    name="view_itassets",
    table="hardware_assets",
    known_fields=(
        "Asset_ID bigint, CS_Name string, CS_Type string, CS_Serial string, CS_Model string, "
        "CS_Installation_Date string, Parent_ID bigint, Cost double, "
        "Location struct<Site string, Floor bigint>, Addresses string"
    ),
    arrays=("Addresses",),
    derived=(
        DerivedColumn("CS_Installation_Date", "CS_Installation_Date", parse_day_first),
        DerivedColumn(
            "Assumed HW Expiration Date", "CS_Installation_Date", _estimate_expiry
        ),
    ),
)
VIEWS = {view.name: view for view in (APPLICATIONS, DATABASES, MIDDLEWARE, HARDWARE)}


def database_assets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict: bool = False,
    maps: Sequence[str] = (),
) -> DataFrame:
    """Load database assets, adding each one's major.minor version."""
    return load_view(
        Landing(spark, source), Warehouse(spark, target), DATABASES, strict, maps
    )


def middleware_assets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict: bool = False,
    maps: Sequence[str] = (),
) -> DataFrame:
    """Load middleware assets, replacing each description with the short hostname extracted from it."""
    return load_view(
        Landing(spark, source), Warehouse(spark, target), MIDDLEWARE, strict, maps
    )


def hardware_assets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict: bool = False,
    maps: Sequence[str] = (),
) -> DataFrame:
    """Load hardware assets, parsing installation dates as day-first and estimating expiry five years later."""
    return load_view(
        Landing(spark, source), Warehouse(spark, target), HARDWARE, strict, maps
    )


def application_assets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict: bool = False,
    view_name: str = APPLICATIONS.name,
    maps: Sequence[str] = (),
) -> DataFrame:
    """Load application assets, or any other view given by ``view_name``."""
    return load_view(
        Landing(spark, source),
        Warehouse(spark, target),
        resolve_view(view_name),
        strict,
        maps,
    )


def resolve_view(name: str) -> AssetView:
    """Look up a known view by name, falling back to a generic view with ``name`` as its table name."""
    return VIEWS.get(name, AssetView(name, table=name))


def resolve_view_with_own_table_name(name: str) -> AssetView:
    """Resolve a view and use ``name`` as its table name, even for a known view."""
    return replace(resolve_view(name), table=name)


def list_landed_views(landing: Landing) -> list[str]:
    """List the names of all views with at least one response, excluding the view catalog. Each maps to a table."""
    pages = landing.table("view_pages").filter("view_name != 'catalog'")
    return sorted(pages.agg(collect_set("view_name")).first()[0])


def load_view(
    landing: Landing,
    warehouse: Warehouse,
    view: AssetView,
    strict: bool = False,
    maps: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`store_view` and return the known fields, or the stored rows if the view declares none."""
    stored = store_view(landing, warehouse, view, strict, maps)
    return known_fields(stored.records, view) if view.known_fields else stored.rows


def store_view(
    landing: Landing,
    warehouse: Warehouse,
    view: AssetView,
    strict: bool = False,
    maps: Sequence[str] = (),
) -> StoredView:
    """Overwrite a view's table with all fields of its records, skipping the write if there are no records.

    Each field becomes a typed column. Each object listed in ``maps`` is kept as one JSON column, not flattened.
    """
    scans = validate_scans(
        Scans.read(landing, VIEW_PAGING, view.name), warehouse, view.table, strict
    )
    records, record_count = materialize_with(
        scans.records().withColumn("cells", flatten_json_record("record", maps)),
        count("*"),
    )
    schema = OpenSchema.of(records, RECORD_ORDER)
    finding_name = f"{view.table}_integers_stored_as_text"
    if schema.overflowing() or warehouse.finding(finding_name).exists():
        warehouse.report(
            finding_name,
            create_small_dataframe(
                landing.spark, zip(schema.overflowing()), "column_name string"
            ),
        )
    derived_columns = _build_derived_columns(view, _cell_text)
    rows = records.select(
        "cells",
        *(expr.alias(name) for name, expr in derived_columns.items()),
        "site_id",
    )
    rows = schema.spread(rows, replaced=derived_columns)
    return StoredView(
        records,
        schema,
        (
            write_inferred(warehouse.table(view.table), rows)
            if record_count
            else normalize_for_storage(rows)
        ),
    )


def known_fields(records: DataFrame, view: AssetView) -> DataFrame:
    """Return one row per record with its ``site_id``, the view's flattened known fields and the derived columns."""
    parsed = records.select(
        "site_id", from_json("record", view.known_fields).alias("fields")
    )
    flattened = flatten_records(parsed.select("site_id", "fields.*"), separator="_")
    array_columns = {name: compact_json(column(name)) for name in view.arrays}
    rows = flattened.withColumns(array_columns | _build_derived_columns(view, column))
    return rows.toDF(*(name.lower().replace(" ", "_") for name in rows.columns))


def read_asset_rows(landing: Landing, view: AssetView) -> DataFrame:
    """Read a view's :func:`known_fields` from the landing zone without writing anything."""
    return known_fields(Scans.read(landing, VIEW_PAGING, view.name).records(), view)


def _build_derived_columns(
    view: AssetView, get_field_text: Callable[[str], Column]
) -> dict[str, Column]:
    return {
        spec.name: spec.compute(get_field_text(spec.field)) for spec in view.derived
    }


def _cell_text(column_name: str) -> Column:
    return get(
        "cells.text", array_position("cells.column_name", column_name).cast("int") - 1
    )
