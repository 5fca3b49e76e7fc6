"""Publish the inventories and the SAN report as catalog tables that any SQL query in the session can use."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from rackledger.filesystem import Location
from rackledger.loaders.inventory_columns import HOSTS, VMS
from rackledger.loaders.san import SAN_LOOKUP_KEY
from rackledger.operators.columns import quoted
from rackledger.plans.publishing import DECLARED_WIDTHS
from rackledger.plans.refresh import select_loaders, run_loaders
from rackledger.session import run_in_parallel, create_small_dataframe
from rackledger.sinks.catalog import CatalogTable, choose_bucket_count
from rackledger.sinks.warehouse import Warehouse
from rackledger.sinks.writers import compute_column_widths
from rackledger.sources.landing import Landing

DATABASE = "estate"
TABLE_KEYS = {
    VMS.table: "vm_name",
    HOSTS.table: HOSTS.lookup_key,
    "san_report": SAN_LOOKUP_KEY,
}

_JOIN_PARTNERS = {HOSTS.table: "san_report", "san_report": HOSTS.table}
_DESCRIPTION_SCHEMA = "table_name string, key_column string, key_width int, row_count bigint, distinct_keys bigint, joined_rows bigint"


def catalog_table_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Publish the VM, host and SAN reports as catalog tables that enforce column widths and join without a shuffle.

    The reports are loaded first, which quarantines rows that violate a declared type or width. Returns the summary
    from :func:`describe_tables`.
    """
    warehouse = Warehouse(spark, target)
    run_loaders(Landing(spark, source), warehouse, select_loaders(list(TABLE_KEYS)))
    return describe_tables(publish_tables(warehouse, database))


def publish_tables(
    warehouse: Warehouse, database: str = DATABASE
) -> dict[str, CatalogTable]:
    """Overwrite the catalog tables with the stored reports. A key with no declared width uses its maximum length."""
    spark = warehouse.spark
    source_tables = {name: warehouse.table(name) for name in TABLE_KEYS}
    sizes = (
        sum(Location(spark, folder).size() for folder in table.folders())
        for table in source_tables.values()
    )
    num_buckets = choose_bucket_count(max(sizes))
    tables = {name: CatalogTable(spark, database, name) for name in TABLE_KEYS}

    def publish_table(name: str) -> None:
        df = source_tables[name].read()
        key = TABLE_KEYS[name]
        widths = DECLARED_WIDTHS.get(name) or {
            key: compute_column_widths(df.select(key)).first().width
        }
        tables[name].replace(
            df, warehouse.root / "catalog" / name, widths, key, num_buckets
        )

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    run_in_parallel(spark, [partial(publish_table, name) for name in tables])
    return tables


def describe_tables(tables: Mapping[str, CatalogTable]) -> DataFrame:
    """Return each published table's key column, key width, and current ``row_count`` and ``distinct_keys``.

    ``joined_rows`` counts the hosts with a matching SAN row, or the SAN rows with a matching host.
    """

    def describe_table(name: str) -> tuple:
        df = tables[name].read()
        key = TABLE_KEYS[name]
        joined_count = None
        if join_table := _JOIN_PARTNERS.get(name):
            join_keys_df = (
                tables[join_table].read().select(TABLE_KEYS[join_table]).distinct()
            )
            joined_count = df.join(
                join_keys_df, col(key) == col(TABLE_KEYS[join_table]), "left_semi"
            ).count()
        return (
            name,
            key,
            tables[name].widths()[key],
            *df.agg(count("*"), count_distinct(key)).first(),
            joined_count,
        )

    spark = tables[HOSTS.table].spark
    return create_small_dataframe(
        spark,
        run_in_parallel(spark, [partial(describe_table, name) for name in tables]),
        _DESCRIPTION_SCHEMA,
    )
