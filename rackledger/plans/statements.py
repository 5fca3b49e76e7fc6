"""Run user-supplied Spark SQL against the stored tables.

The tables are exposed to Spark only as read-only views. Writes go to a staging area first and are then committed
like any other load, so a failed statement changes nothing.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rackledger.errors import LoadError
from rackledger.loaders.nas import nas_report
from rackledger.loaders.san import san_report
from rackledger.operators.columns import quoted, normalize_for_storage
from rackledger.plans.statement_parts import ParsedStatement, parse_statement
from rackledger.scratch import new_scratch_path
from rackledger.session import create_small_dataframe
from rackledger.sinks.changes import read_current_rows
from rackledger.sinks.warehouse import Table, Warehouse
from rackledger.sinks.writers import write_inferred
from rackledger.sources.landing import Landing

log = logging.getLogger(__name__)

# Maps each target folder that a statement can read to the suffix added to its view names.
VIEW_SUFFIXES = {
    "findings": "",
    "snapshots": "_snapshot",
    "quarantine": "_quarantine",
    "changes": "",
    "tables": "",
}

LARGE_STORAGE_BY_APPLICATION = """
    CREATE TABLE large_storage_by_application USING parquet AS
    SELECT app_id,
           count(*) AS report_rows,
           count(DISTINCT server_name) AS servers,
           max(total_size_tb) AS largest_tb
    FROM san_report
    WHERE total_size_tb >= :min_tb
    GROUP BY app_id
"""

ADD_UNEXPORTED_SHARES = """
    INSERT INTO nas_report (share_path, frame_name, app_id)
    SELECT share_path, frame_name, app_id
    FROM nas_master LEFT ANTI JOIN (SELECT DISTINCT share_path FROM nas_report) USING (share_path)
    WHERE share_path IS NOT NULL
"""
RENAME_APPLICATION = "UPDATE nas_report SET app_id = :new_app WHERE app_id = :old_app"
DELETE_OVERFULL_SHARES = "DELETE FROM nas_report WHERE used_tb > allocated_tb"
FAILING_OVERWRITE = """
    INSERT OVERWRITE nas_report (share_path)
    SELECT if(id < 999, string(id), raise_error('this overwrite is meant to fail')) FROM range(1000)
"""


def custom_sql_statement(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    statement: str = LARGE_STORAGE_BY_APPLICATION,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Load the SAN report and run one statement on it, by default a summary of the rows with at least 1 TB."""
    warehouse = Warehouse(spark, target)
    san_report(spark, source, warehouse.root.path)
    return run_statement(
        warehouse, statement, {"min_tb": 1} if parameters is None else parameters
    )


def table_change_statements(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    statements: Sequence[str] = (),
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Load the NAS report and its master sheet, apply SQL corrections, and return the stored report.

    The statements run in order, each in its own commit. The first to fail raises its error and changes nothing.

    Without ``statements``, the default corrections run: insert shares found only in the master sheet, rename the
    application ``old_app`` to ``new_app``, and delete shares whose usage exceeds their allocation. An overwrite that
    fails midway is then simulated to verify that the target's storage preserves the corrected rows.
    """
    warehouse = Warehouse(spark, target)
    report_df = nas_report(spark, source, warehouse.root.path)
    write_inferred(
        warehouse.table("nas_master"), Landing(spark, source).table("nas_master")
    )
    parameters = (
        {"old_app": "APP-1", "new_app": "APP-CORE"}
        if parameters is None
        else parameters
    )
    for statement in statements or (
        ADD_UNEXPORTED_SHARES,
        RENAME_APPLICATION,
        DELETE_OVERFULL_SHARES,
    ):
        run_statement(warehouse, statement, parameters)
    if not statements:
        _simulate_failed_overwrite(warehouse)
    table = warehouse.table("nas_report")
    return table.read() if table.exists() else report_df.limit(0)


def run_statement(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any]
) -> DataFrame:
    """Run one statement with named ``parameters``. It can reference any stored table or finding by name.

    A query returns its result. CREATE TABLE writes its table to the warehouse, overwriting any of the same name, and
    returns it. INSERT, UPDATE, DELETE, TRUNCATE and DROP commit a new table version and return the version number.
    Other statements are rejected, and errors propagate. The statement runs in an isolated session and namespace, so it
    can neither resolve the caller's views and tables by unqualified name nor modify them.
    """
    parsed = parse_statement(warehouse.spark, statement)
    with _staging_session(warehouse) as session:
        if parsed.table:
            return _run_write_statement(warehouse, session, parsed, dict(parameters))
        result_df = session.sql(statement, dict(parameters))
        for new_table in session.sql("SHOW TABLES").filter("NOT isTemporary").collect():
            table, df = warehouse.table(new_table.tableName), session.table(
                f"{new_table.namespace}.{new_table.tableName}"
            )
            result_df = (
                table.read()
                if parsed.is_conditional and table.exists()
                else write_inferred(table, df)
            )
        return result_df


def _simulate_failed_overwrite(warehouse: Warehouse) -> None:
    try:
        run_statement(warehouse, FAILING_OVERWRITE, {})
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        log.info("the rehearsed overwrite failed as it should")


@contextmanager
def _staging_session(warehouse: Warehouse) -> Iterator[SparkSession]:
    session = warehouse.spark.newSession()
    for setting, value in warehouse.spark.conf.getAll.items():
        if session.conf.isModifiable(setting):
            session.conf.set(setting, value)
    for area, suffix in VIEW_SUFFIXES.items():
        for name, table in (
            Warehouse(session, warehouse.root.path).contents(area).items()
        ):
            df = read_current_rows(table) if area == "changes" else table.read()
            # The no-op filter makes the view read-only: Spark can write through a view of a plain scan.
            df.filter("true").createOrReplaceTempView(quoted(name + suffix))

    namespace = f"statement_{uuid.uuid4().hex}"
    session.sql(
        f"CREATE DATABASE {namespace} LOCATION :folder",
        {"folder": new_scratch_path(session, "statement")},
    )
    try:
        session.catalog.setCurrentDatabase(namespace)
        yield session
    finally:
        session.sql(f"DROP DATABASE {namespace} CASCADE")


def _run_write_statement(
    warehouse: Warehouse,
    session: SparkSession,
    parsed: ParsedStatement,
    parameters: dict[str, Any],
) -> DataFrame:
    table = {name.lower(): table for name, table in warehouse.contents().items()}.get(
        parsed.table.lower()
    )
    if table:
        _apply_statement(table, parsed, session, parameters)
    elif not parsed.is_conditional:
        raise LoadError(f"there is no stored table {parsed.table} to change")
    versions = [(parsed.table, table.version())] if table else []
    return create_small_dataframe(
        warehouse.spark, versions, "table_name string, version bigint"
    )


def _apply_statement(
    table: Table,
    parsed: ParsedStatement,
    session: SparkSession,
    parameters: dict[str, Any],
) -> None:
    if table.is_incremental():
        raise LoadError(
            f"{parsed.table} is kept by an incremental job, whose record of progress a change would falsify"
        )
    match parsed.verb:
        case "insert" | "overwrite":
            staging_table = f"staged_{uuid.uuid4().hex}"
            session.catalog.createTable(
                staging_table, source="parquet", schema=table.read().schema
            )
            session.sql(quoted(staging_table).join(parsed.around_table), parameters)
            write = table.append if parsed.verb == "insert" else table.replace
            write(normalize_for_storage(session.table(staging_table)))
        case "update" | "delete":
            table.replace(
                normalize_for_storage(
                    session.sql(
                        _build_rewrite_query(parsed, table.read().schema), parameters
                    )
                )
            )
        case "truncate":
            table.replace(table.read().limit(0))
        case "drop":
            table.drop()


def _build_rewrite_query(parsed: ParsedStatement, schema: StructType) -> str:
    """Build a query for the table's rows after an UPDATE or DELETE. New values are computed from the original row."""
    assignments = {name.lower(): value for name, value in parsed.assignments}
    if len(assignments) < len(parsed.assignments) or not assignments.keys() <= set(
        map(str.lower, schema.names)
    ):
        raise LoadError(
            f"UPDATE can set each of these columns once: {', '.join(schema.names)}"
        )

    alias = parsed.alias or quoted(parsed.table)
    match_col = f"matched_{uuid.uuid4().hex}"
    columns = []
    for field in schema:
        name, value = quoted(field.name), assignments.get(field.name.lower())
        update_expr = f"if({match_col}, CAST(({value}) AS {field.dataType.simpleString()}), {name}) AS {name}"
        columns.append(name if value is None else update_expr)
    subquery = f"SELECT *, ({parsed.condition}) AS {match_col} FROM {quoted(parsed.table)} AS {alias}"
    where_clause = f"WHERE {match_col} IS NOT TRUE" if parsed.verb == "delete" else ""
    return f"{parsed.with_clause} SELECT {', '.join(columns)} FROM ({subquery}) AS {alias} {where_clause}"
