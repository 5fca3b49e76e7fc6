"""Read raw files from any Spark-accessible path into DataFrames that match the landing table schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, decode, explode, lit

from rackledger.errors import SchemaError
from rackledger.sources.cells import CellSpec, number_cell, read_cells
from rackledger.sources.workbooks import (
    unpack_workbooks,
    find_unreadable_workbooks,
    extract_workbook_records,
)

# Maps the columns of the two master tables to their header names in the manually maintained sheets.
MASTER_CELLS = {
    "nas_master": {
        "share_path": CellSpec("Path"),
        "app_id": CellSpec("APP-ID"),
        "frame_name": CellSpec("Frame Name"),
    },
    "san_master": {
        "storage_group_name": CellSpec("StorageGroupName"),
        "server_name": CellSpec("ServerName"),
        "system_display_name": CellSpec("SystemDisplayName"),
        "app_id": CellSpec("APP -ID"),
        "application_name": CellSpec("Application Name"),
        "total_size_tb": CellSpec("TotalSize(TB)", number_cell),
        "used_tb": CellSpec("Used(TB)", number_cell),
    },
}


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file under ``path``, which may be a glob. ``file_id`` hashes the path and modification time."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            "xxhash64(path, modificationTime) AS file_id",
            "substring_index(path, '/', -1) AS file_name",
            "CAST(modificationTime AS timestamp_ntz) AS modified_at",
            "content AS file_bytes",
        )
    )


def export_files(
    spark: SparkSession, path: str, kind: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read each delimited export under ``path`` as a single string, tagged with the export ``kind``."""
    return read_workbook_files(spark, path).select(
        "file_id",
        lit(kind).alias("export_kind"),
        "file_name",
        "modified_at",
        decode("file_bytes", encoding).alias("file_text"),
    )


def read_master_sheet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a master table from the first sheet of each workbook under ``path``.

    A corrupt file or missing column raises ``SchemaError``, since incomplete master data would silently break lookups.
    """
    workbooks = unpack_workbooks(read_workbook_files(spark, path), all_sheets=False)
    if corrupt_file := find_unreadable_workbooks(workbooks).first():
        raise SchemaError(
            f"{corrupt_file.file_name} is no workbook: {corrupt_file.problem}"
        )
    required_headers = {spec.header_name for spec in MASTER_CELLS[table_name].values()}
    found_headers = workbooks.select(explode("header").alias("name")).filter(
        col("name").isin(required_headers)
    )
    if missing_headers := sorted(
        required_headers.difference(found_headers.agg(collect_set("name")).first()[0])
    ):
        raise SchemaError(
            f"the sheet for {table_name} lacks {', '.join(missing_headers)}"
        )
    return extract_workbook_records(workbooks).select(
        *read_cells(MASTER_CELLS[table_name])
    )
