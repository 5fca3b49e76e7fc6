"""Audits of the API responses that collectors received and the requests they need to retry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit, struct

from rackledger.errors import IncompleteScanError
from rackledger.functions.payloads import parse_json_object
from rackledger.operators.columns import rename_columns, union_by_name
from rackledger.operators.rows import with_expensive_column
from rackledger.scratch import materialize
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing
from rackledger.sources.resources import (
    ENDPOINTS,
    RESOURCE_RUN_KEYS,
    extract_listed_resources,
)
from rackledger.sources.scans import (
    RESOURCE_PAGING,
    SAN_PAGING,
    VIEW_PAGING,
    Paging,
    Scans,
)


def paged_scan_audit(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Report whether each paginated listing was read completely, with its page and record counts.

    In ``strict`` mode, an incomplete scan raises ``IncompleteScanError``.
    """
    audit = partial(_audit_pagination, Landing(spark, source))
    scans = union_by_name(
        map(audit, (RESOURCE_PAGING, VIEW_PAGING, SAN_PAGING))
    ).select(
        "source_table",
        "site_id",
        "listing",
        "run_date",
        "pages_read",
        "records",
        "complete",
        "ignored_pages",
        "failed_replies",
    )
    if strict:
        scans = materialize(scans)
        if scan := scans.filter("NOT complete").first():
            raise IncompleteScanError(
                f"{scan.listing} of site {scan.site_id} lacks page {scan.pages_read}"
            )
    return scans


def resource_fetch_outcomes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Classify both endpoint requests for every listed resource as ok, failed or unanswered.

    Overwrites the ``resource_retry_list`` table with the failed and unanswered requests.
    """
    landing = Landing(spark, source)
    request_keys = [*RESOURCE_RUN_KEYS, "endpoint"]
    resources = extract_listed_resources(Scans.read(landing, RESOURCE_PAGING).records())
    requests = resources.withColumn(
        "endpoint", explode(lit(list(ENDPOINTS)))
    ).distinct()

    body = parse_json_object(col("body"), "message string")
    is_success = col("http_status").eqNullSafe(200) & body.isNotNull()
    responses = (
        with_expensive_column(
            landing.payloads("resource_replies"), "is_good", is_success
        )
        .groupBy(*request_keys)
        .agg(
            count_distinct("reply_id").alias("attempts"),
            F.max(struct("is_good", "reply_id", "http_status", "error_text")).alias(
                "deciding"
            ),
        )
    )
    outcomes = requests.join(responses, request_keys, "left").selectExpr(
        *request_keys,
        "zeroifnull(attempts) AS attempts",
        "CASE deciding.is_good WHEN true THEN 'ok' WHEN false THEN 'failed' ELSE 'unanswered' END AS outcome",
        "deciding.reply_id",
        "deciding.http_status",
        "deciding.error_text",
    )
    outcomes = materialize(outcomes)
    Warehouse(spark, target).table("resource_retry_list").replace(
        outcomes.filter("outcome != 'ok'")
    )
    return outcomes


def _audit_pagination(landing: Landing, paging: Paging) -> DataFrame:
    scans = rename_columns(
        Scans.read(landing, paging).audit(), {paging.listing: "listing"}
    )
    return scans.withColumn("source_table", lit(paging.table))
