"""Load sources that have no declared schema and profile the resulting tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rackledger.loaders.assets import (
    list_landed_views,
    store_view,
    resolve_view_with_own_table_name,
)
from rackledger.operators.columns import union_by_name
from rackledger.operators.profiles import measure_columns
from rackledger.scratch import materialize
from rackledger.session import run_in_parallel, create_small_dataframe
from rackledger.sinks.warehouse import Warehouse
from rackledger.sinks.writers import write_inferred
from rackledger.sources.backup_service import counting_report_replies
from rackledger.sources.cells import CellText, as_written, infer_typed_cells
from rackledger.sources.delimited import parse_delimited_records, parse_export_records
from rackledger.sources.landing import Landing
from rackledger.sources.open_records import OpenSchema
from rackledger.sources.workbooks import (
    as_formatted,
    unpack_workbooks,
    find_unreadable_workbooks,
    extract_workbook_records,
)

FILE_TABLE_PREFIX = "typed_"

_VIEW_COLUMNS_SCHEMA = (
    "view_name string, column_name string, column_no int, stored_type string, "
    "row_count bigint, filled_values bigint, distinct_values bigint"
)


def stored_view_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    views: Sequence[str] = (),
    strict: bool = False,
    maps: Sequence[str] = (),
) -> DataFrame:
    """Write each asset view to a table of the same name and return its column positions, types and value counts.

    All views are loaded unless ``views`` is given. Columns are ordered by first appearance, with derived columns last.
    The scan's ``site_id`` is stored but not profiled. An empty view keeps its existing table and returns no rows.
    Objects named in ``maps`` are kept as single columns instead of being flattened.
    """
    landing = Landing(spark, source)
    warehouse = Warehouse(spark, target)

    def load_view(name: str) -> DataFrame:
        view = resolve_view_with_own_table_name(name)
        stored = store_view(landing, warehouse, view, strict, maps)
        values = stored.schema.stored_values(
            stored.rows, added=[derived.name for derived in view.derived]
        )
        row_count = stored.rows.count()
        column_stats = measure_columns(
            values if row_count else values.limit(0), "filled_values", "distinct_values"
        )
        metadata = {
            "view_name": lit(name),
            "column_no": col("position") + 1,
            "row_count": lit(row_count),
        }
        return column_stats.withColumns(metadata).drop("position")

    empty_df = create_small_dataframe(spark, [], _VIEW_COLUMNS_SCHEMA)
    profiles = run_in_parallel(
        spark,
        [
            partial(load_view, name)
            for name in dict.fromkeys(views or list_landed_views(landing))
        ],
    )
    return union_by_name([empty_df, *profiles])


def typed_file_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all exports, backup reports and workbooks to one typed table per source and return column statistics.

    The tables are ``typed_nas``, ``typed_clients``, ``typed_reports``, ``typed_storage`` and ``typed_lifecycle``. Each
    column gets the first type that fits all its cells: timestamp if they are formatted as dates, then bigint, double,
    boolean and string. Missing cells are null. Headers that differ only in case are listed under the first spelling.
    Unreadable files are reported and skipped.
    """
    landing = Landing(spark, source)
    warehouse = Warehouse(spark, target)

    def write_and_profile(
        name: str,
        records: DataFrame,
        order_by: list[str],
        cell_text: CellText = as_written,
    ) -> DataFrame:
        cells = materialize(
            records.select(infer_typed_cells(cell_text).alias("cells"), *order_by)
        )
        schema = OpenSchema.of(cells, order_by)
        stored = write_inferred(
            warehouse.table(FILE_TABLE_PREFIX + name), schema.spread(cells)
        )
        metrics = ("filled_values", "number_sum", "text_chars")
        row_count = lit(stored.count()).cast("bigint").alias("row_count")
        column_stats = measure_columns(schema.stored_values(stored), *metrics)
        return column_stats.select(
            lit(name).alias("source"), "column_name", "stored_type", row_count, *metrics
        )

    def load_exports(kind: str) -> DataFrame:
        files = landing.payloads("export_files").filter(col("export_kind") == kind)
        unreadable = files.filter("coalesce(file_text, '') = ''").select(
            "file_id", "file_name"
        )
        warehouse.report(f"{FILE_TABLE_PREFIX}{kind}_unreadable_files", unreadable)
        return write_and_profile(
            kind,
            parse_export_records(files, kind, drop_header_rows=kind == "clients"),
            ["file_id"],
        )

    def load_reports() -> DataFrame:
        responses = counting_report_replies(
            landing.payloads("backup_replies").filter("pass_no IN (1, 2)")
        )
        return write_and_profile(
            "reports",
            parse_delimited_records(responses.select("reply_id", "body"), "body"),
            ["reply_id"],
        )

    def load_workbooks(kind: str, all_sheets: bool) -> DataFrame:
        workbooks = unpack_workbooks(landing.payloads(f"{kind}_books"), all_sheets)
        warehouse.report(
            f"{FILE_TABLE_PREFIX}{kind}_unreadable_files",
            find_unreadable_workbooks(workbooks),
        )
        return write_and_profile(
            kind, extract_workbook_records(workbooks), ["file_id", "tab"], as_formatted
        )

    loaders = [
        partial(load_exports, "nas"),
        partial(load_exports, "clients"),
        load_reports,
        partial(load_workbooks, "storage", all_sheets=False),
        partial(load_workbooks, "lifecycle", all_sheets=True),
    ]
    return union_by_name(run_in_parallel(spark, loaders, len(loaders)))
