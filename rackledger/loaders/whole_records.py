"""Load all asset views into one five-column table, storing each record as a VARIANT to preserve value types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rackledger.loaders.scan_check import validate_scans
from rackledger.operators.variants import extract_path_values
from rackledger.scratch import scratch_scope
from rackledger.session import configured
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing
from rackledger.sources.scans import VIEW_PAGING, Scans

RECORD_TABLE = "asset_records"
DEFAULT_PATHS = (
    "Asset_ID",
    "DB_Name",
    "DB_NAME",
    "Size_GB",
    "Owner",
    "Owner.Contact.Email",
    "Location.Floor",
    "Ports",
    "Depends_On[0]",
    "Listeners[0].tls",
    "Listeners[1].port",
)

_LOSSLESS_VARIANT_SETTINGS = {
    # Keep the last value of a duplicate key. Spark would otherwise reject the whole page.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding would coerce a field with mixed integer and fractional values to decimal.
    "spark.sql.variant.writeShredding.enabled": "false",
}


def view_path_values(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    paths: Sequence[str] = DEFAULT_PATHS,
    strict: bool = False,
) -> DataFrame:
    """Write the full asset records to ``asset_records`` and return each record's typed values at ``paths``.

    To query other paths without reloading, use ``extract_path_values``, or ``variant_get`` in SQL, on the stored table.
    """
    stored = store_whole_records(
        Landing(spark, source), Warehouse(spark, target, guarded=strict), strict
    )
    return extract_path_values(stored, "record", paths)


def store_whole_records(
    landing: Landing, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Overwrite the table with the records of all non-catalog views, keeping duplicates, and report incomplete scans."""
    responses = landing.payloads(VIEW_PAGING.table).filter("view_name != 'catalog'")
    with scratch_scope(), configured(landing.spark, _LOSSLESS_VARIANT_SETTINGS):
        scans = validate_scans(
            Scans.of(responses, VIEW_PAGING, typed=True),
            warehouse,
            RECORD_TABLE,
            strict,
        )
        records = scans.records().select(
            "view_name", "site_id", "page_no", "record_no", "record"
        )
        return warehouse.table(RECORD_TABLE).replace(records)
