"""Publish warehouse tables as views in the Spark catalog."""

from rackledger.operators.columns import quoted
from rackledger.sinks.warehouse import Table


def publish_view(database: str, name: str, table: Table) -> None:
    """Create or replace the view ``database.name`` over an unpartitioned table's current data folders.

    No data is copied, and the view is replaced in a single statement.
    """
    query = " UNION ALL ".join(
        f"TABLE parquet.{quoted(folder)}" for folder in table.folders()
    )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {query}"
    )
