"""Query a service directly, without first writing its responses to the landing zone."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from rackledger.sources.landing import Landing
from rackledger.sources.paged_source import register_service, extract_service_records
from rackledger.sources.scans import VIEW_PAGING, Paging
from rackledger.sources.services import Request, Service


def paged_service_table(
    spark: SparkSession,
    source: str,
    request: Request | str | None = None,
    where: str = "view_name != 'catalog'",
    strict: bool = False,
    max_in_flight: int = Service.max_in_flight,
) -> DataFrame:
    """Read live asset register records for the sites and views found in the landing zone.

    ``request`` is the function that calls the service, or its name as ``module:function``. The ``where`` predicate is
    pushed down, so the sites and views it excludes are not requested.
    """
    listings_df = Landing(spark, source).table(VIEW_PAGING.table)
    return read_service_table(
        Service.of(request, max_in_flight), VIEW_PAGING, listings_df, strict
    ).filter(where)


def read_service_table(
    service: Service, paging: Paging, listings_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Read the listings' records with :func:`extract_service_records`. Every Spark action queries the service again."""
    format_name = f"{paging.table}_{uuid.uuid4().hex}"
    register_service(format_name, service, paging, listings_df)
    return extract_service_records(
        listings_df.sparkSession.read.format(format_name).load(), paging, strict
    )
