"""Validation of incoming export files and workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rackledger.loaders.backups import REQUIRED_CLIENT_HEADERS
from rackledger.loaders.books import RELEASE_CELLS
from rackledger.loaders.nas import REQUIRED_SHARE_HEADERS
from rackledger.operators.columns import union_by_name
from rackledger.sources.cells import missing_header_names
from rackledger.sources.delimited import summarize_exports
from rackledger.sources.landing import Landing
from rackledger.sources.workbooks import unpack_workbooks, summarize_workbooks

# The header names that the loader requires for each kind of file.
REQUIRED_HEADERS = {
    "nas": REQUIRED_SHARE_HEADERS,
    "clients": REQUIRED_CLIENT_HEADERS,
    "lifecycle": [RELEASE_CELLS["version"].header_name],
    "storage": [],
}


def input_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each export and workbook is readable, with its record count and missing required columns."""
    landing = Landing(spark, source)
    exports = landing.payloads("export_files")
    summaries = {
        "nas": summarize_exports(exports, "nas"),
        "clients": summarize_exports(exports, "clients"),
        "lifecycle": summarize_workbooks(
            unpack_workbooks(landing.payloads("lifecycle_books"), True)
        ),
        "storage": summarize_workbooks(
            unpack_workbooks(landing.payloads("storage_books"), False)
        ),
    }
    return union_by_name(
        _with_missing_columns(files, kind) for kind, files in summaries.items()
    )


def _with_missing_columns(files: DataFrame, kind: str) -> DataFrame:
    return files.select(
        lit(kind).alias("file_kind"),
        "file_id",
        "file_name",
        "readable",
        "records",
        when(col("readable"), missing_header_names(REQUIRED_HEADERS[kind])).alias(
            "absent_columns"
        ),
    )
