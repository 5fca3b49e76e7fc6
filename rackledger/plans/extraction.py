"""Ingest data into the landing zone from live services and file drops."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, zeroifnull

from rackledger.errors import LoadError
from rackledger.loaders.backups import BackupPasses
from rackledger.operators.columns import union_by_name
from rackledger.scratch import new_scratch_path
from rackledger.sources.backup_service import node_ids, report_links
from rackledger.sources.delimited import EXPORT_SEPARATORS
from rackledger.sources.folders import (
    MASTER_CELLS,
    export_files,
    read_master_sheet,
    read_workbook_files,
)
from rackledger.sources.landing import Landing
from rackledger.sources.resources import (
    ENDPOINTS,
    RESOURCE_RUN_KEYS,
    extract_listed_resources,
)
from rackledger.sources.scans import RESOURCE_PAGING, SAN_PAGING, VIEW_PAGING, Scans
from rackledger.sources.services import (
    Request,
    Service,
    ingest_missing_replies,
    ingest_replies,
    ingest_pages,
)

FILE_KINDS = (
    *EXPORT_SEPARATORS,
    "storage_books",
    "lifecycle_books",
    *MASTER_CELLS,
    "backup_servers",
)
PAGING_CONFIGS = (RESOURCE_PAGING, VIEW_PAGING, SAN_PAGING)


def live_service_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    request: Request | str | None = None,
    max_in_flight: int = Service.max_in_flight,
    fresh_since: datetime = Service.fresh_since,
) -> DataFrame:
    """Re-extract one landing zone's listings and backup servers into another, and count the responses by status.

    ``request`` is the function that calls the services, or its name as ``module:function``. Rerun the job with the
    same ``target`` to resume after an interruption. To reuse the target for a later extraction, pass ``fresh_since``:
    anything fetched before that time (UTC) is requested again, and new successful responses supersede the old ones.
    """
    source_landing = Landing(spark, source)
    service = replace(Service.of(request, max_in_flight), fresh_since=fresh_since)
    target_landing = Landing(spark, target or new_scratch_path(spark, "landing"))
    listing_dfs = [source_landing.table(paging.table) for paging in PAGING_CONFIGS]
    return extract_services(
        service, target_landing, *listing_dfs, source_landing.table("backup_servers")
    )


def extract_services(
    service: Service,
    landing: Landing,
    resource_listings_df: DataFrame,
    view_listings_df: DataFrame,
    san_listings_df: DataFrame,
    backup_servers_df: DataFrame,
) -> DataFrame:
    """Fetch all service data the loaders need, append it to ``landing``, and count the responses by status.

    Each listings DataFrame holds the key columns of its scan. Fetches run sequentially so that the limit on in-flight
    requests applies to the whole extraction. Requests that already have a response in ``landing`` are skipped.
    """
    pages_df = ingest_pages(service, landing, RESOURCE_PAGING, resource_listings_df)
    resources_df = extract_listed_resources(
        Scans.of(pages_df, RESOURCE_PAGING).records()
    )
    resource_requests_df = resources_df.withColumn(
        "endpoint", explode(lit(list(ENDPOINTS)))
    )
    responses_by_table = {
        "resource_pages": pages_df,
        "resource_replies": ingest_missing_replies(
            service, landing, "resource_replies", resource_requests_df
        ),
        "view_pages": ingest_pages(service, landing, VIEW_PAGING, view_listings_df),
        "san_pages": ingest_pages(service, landing, SAN_PAGING, san_listings_df),
        "backup_replies": land_backup_reports(service, landing, backup_servers_df),
    }
    response_dfs = (
        df.select(lit(name).alias("landing_table"), "http_status", "body_bytes")
        for name, df in responses_by_table.items()
    )
    return (
        union_by_name(response_dfs)
        .groupBy("landing_table", "http_status")
        .agg(
            count("*").alias("replies"),
            zeroifnull(F.sum("body_bytes")).alias("body_bytes"),
        )
    )


def refetch_resources(service: Service, landing: Landing, retry_df: DataFrame) -> None:
    """Retry the requests in the ``resource_retry_list`` table. Successful responses supersede the earlier ones."""
    ingest_replies(
        service,
        landing,
        "resource_replies",
        retry_df.select(*RESOURCE_RUN_KEYS, "endpoint"),
    )


def land_backup_reports(
    service: Service, landing: Landing, servers_df: DataFrame
) -> DataFrame:
    """Fetch each server's nodes, each node's link and each link's report, then retry once for missing servers."""

    def fetch(kind: str, keys_df: DataFrame, pass_no: int = 1) -> DataFrame:
        requests_df = keys_df.toDF("request_key").dropna()
        requests_df = requests_df.select(
            lit(kind).alias("request_kind"), "*", lit(pass_no).alias("pass_no")
        )
        return ingest_missing_replies(service, landing, "backup_replies", requests_df)

    nodes_df = fetch("nodes", servers_df.select("server_name"))
    links_df = fetch("link", node_ids(nodes_df).select("node_id"))
    first_pass_df = union_by_name(
        [
            nodes_df,
            links_df,
            fetch("report", report_links(links_df).select("report_link")),
        ]
    )
    retry_links_df = BackupPasses(servers_df, first_pass_df).retry_links()
    return first_pass_df.unionByName(fetch("report", retry_links_df, pass_no=2))


def land_files(landing: Landing, kind: str, path: str) -> None:
    """Append the files under ``path`` to the landing table for their ``kind``, one of :data:`FILE_KINDS`.

    Previously ingested exports and workbooks are skipped. A master sheet can be ingested only once, since a second
    copy would duplicate every lookup match. Server lists are CSV files with the header ``server_name,server_list``.
    """
    spark = landing.spark
    if kind not in FILE_KINDS:
        raise LoadError(
            f"unknown kind of file {kind}; choose from {', '.join(FILE_KINDS)}"
        )
    if kind in MASTER_CELLS:
        if landing.location(kind).exists():
            raise LoadError(f"{landing.folder.path} already has a {kind}")
        landing.append(kind, read_master_sheet(spark, path, kind))
    elif kind == "backup_servers":
        landing.append(
            kind, spark.read.csv(path, header=True, enforceSchema=False).dropna()
        )
    elif kind in EXPORT_SEPARATORS:
        _land_new_files(landing, "export_files", export_files(spark, path, kind))
    else:
        _land_new_files(landing, kind, read_workbook_files(spark, path))


def _land_new_files(landing: Landing, table_name: str, files: DataFrame) -> None:
    if landing.location(table_name).exists():
        files = files.join(landing.table(table_name), "file_id", "left_anti")
    landing.append(table_name, files)
