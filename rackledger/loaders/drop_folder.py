"""Load delimited exports and workbooks directly from a drop folder, regardless of file size."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json

from rackledger.errors import LoadError
from rackledger.filesystem import Location
from rackledger.operators.columns import union_by_name
from rackledger.scratch import scratch_scope
from rackledger.session import run_in_parallel, create_small_dataframe
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.cells import cells_by_name
from rackledger.sources.delimited import EXPORT_SEPARATORS
from rackledger.sources.delimited_files import scan_delimited
from rackledger.sources.dropped import file_id
from rackledger.sources.workbooks import (
    as_formatted,
    scan_workbooks,
    find_unreadable_workbooks,
    extract_workbook_records,
)

WORKBOOK_FORMAT = "xlsx"
FILE_FORMATS = {
    **EXPORT_SEPARATORS,
    "storage": WORKBOOK_FORMAT,
    "lifecycle": WORKBOOK_FORMAT,
}

_RECORD_SCHEMA = (
    "file_kind string, file_id bigint, sheet_no int, cells string, file_path string"
)
_UNREADABLE_FILE_SCHEMA = (
    "file_kind string, file_id bigint, file_path string, problem string"
)


def drop_folder_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    formats: Mapping[str, str] = FILE_FORMATS,
) -> DataFrame:
    """Load all records from the files in a drop folder into the ``dropped_records`` table and return them.

    ``source`` has one subfolder per file kind, and ``formats`` maps each kind to its separator or to ``xlsx``.
    ``file_id`` comes from a numeric file name such as ``17.csv``, or otherwise from a hash of the path. The table also
    stores the path. ``sheet_no`` is the 1-based worksheet index, and ``cells`` is a JSON object keyed by header name.
    Duplicate records and repeated headers are preserved. Empty and unreadable files are reported, and the rest are
    loaded. Files whose names start with a dot or an underscore, such as in-progress uploads, are ignored.
    """
    folder = Location(spark, source)
    warehouse = Warehouse(spark, target)
    if invalid_formats := [
        fmt
        for fmt in formats.values()
        if fmt != WORKBOOK_FORMAT and (len(fmt) != 1 or fmt in '"\r\n')
    ]:
        raise LoadError(
            f"{invalid_formats[0]!r} is neither a separator nor {WORKBOOK_FORMAT}"
        )
    if not folder.exists():
        raise LoadError(f"the drop folder {folder.path} is absent")

    def read_files(kind: str) -> list[DataFrame]:
        path, fmt = (folder / kind).path, formats[kind]
        dfs = (
            _read_workbook_records(spark, path)
            if fmt == WORKBOOK_FORMAT
            else _read_delimited_records(spark, path, fmt)
        )
        return [
            df.withColumns(
                {"file_kind": lit(kind), "file_id": file_id(col("file_path"))}
            )
            for df in dfs
        ]

    with scratch_scope():
        results = run_in_parallel(
            spark,
            [partial(read_files, kind) for kind in formats if (folder / kind).exists()],
        )
        empty_dfs = [
            create_small_dataframe(spark, [], schema)
            for schema in (_RECORD_SCHEMA, _UNREADABLE_FILE_SCHEMA)
        ]
        records, unreadable_files = map(union_by_name, zip(empty_dfs, *results))
        warehouse.report("dropped_records_unreadable_files", unreadable_files)
        return warehouse.table("dropped_records").replace(records).drop("file_path")


def _read_delimited_records(
    spark: SparkSession, path: str, separator: str
) -> tuple[DataFrame, DataFrame]:
    scan = scan_delimited(spark, path, separator)
    records = scan.records.select("file_path", to_json(cells_by_name()).alias("cells"))
    return records, scan.files.select("file_path", "problem").dropna()


def _read_workbook_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    workbooks = scan_workbooks(spark, path, all_sheets=True)
    file_path = col("file_name").alias("file_path")
    cells = to_json(cells_by_name(as_formatted)).alias("cells")
    records = extract_workbook_records(workbooks, "file_name").select(
        file_path, (col("tab") + 1).alias("sheet_no"), cells
    )
    return records, find_unreadable_workbooks(workbooks).select(file_path, "problem")
