"""Profiling of the asset register's views and the fields of their records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, json_tuple

from rackledger.loaders.assets import RECORD_ORDER
from rackledger.operators.joins import join_summary
from rackledger.sources.landing import Landing
from rackledger.sources.open_records import infer_columns, flatten_json_record
from rackledger.sources.scans import VIEW_PAGING, Scans


def view_catalog(spark: SparkSession, source: str) -> DataFrame:
    """List the views available at each site and whether any of their pages were requested."""
    landing = Landing(spark, source)
    records = Scans.read(landing, VIEW_PAGING, "catalog").records()
    available_views = records.select(
        "site_id", json_tuple("record", "viewName").alias("view_name")
    )
    fetched_views = (
        landing.table("view_pages")
        .selectExpr("site_id", "view_name", "true AS fetched")
        .distinct()
    )
    return join_summary(
        available_views, fetched_views, ["site_id", "view_name"]
    ).fillna({"fetched": False})


def view_cells(spark: SparkSession, source: str) -> DataFrame:
    """Flatten all views to one row per record and field, including nested fields, without a predefined schema."""
    cells = _view_records(spark, source).select(
        "view_name", *RECORD_ORDER, inline(flatten_json_record("record"))
    )
    return cells.selectExpr(
        "view_name",
        *RECORD_ORDER,
        "column_name",
        "kind AS value_kind",
        "if(kind IN ('integer', 'decimal'), NULL, text) AS value_text",
        "if(kind IN ('integer', 'decimal'), double(text), NULL) AS value_number",
    )


def view_schema_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer each view's storage schema and resolve column names that differ only by case."""
    records = _view_records(spark, source).withColumn(
        "cells", flatten_json_record("record")
    )
    columns = infer_columns(records, ["view_name"], RECORD_ORDER)
    return columns.select(
        "view_name", "column_name", "stored_type", "filled_values", "kept"
    )


def _view_records(spark: SparkSession, source: str) -> DataFrame:
    responses = (
        Landing(spark, source).payloads("view_pages").filter("view_name != 'catalog'")
    )
    return Scans.of(responses, VIEW_PAGING).records()
