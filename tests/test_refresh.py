from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException, ParseException

from rackledger.errors import LoadError
from rackledger.plans.refresh import LOADERS, full_refresh
from rackledger.plans.statements import run_statement, table_change_statements
from rackledger.sinks.warehouse import Table, Warehouse
from tests.comparing import to_sorted_tuples
from tests.landing_builder import NAS_HEADER

TABLES = [name for loader in LOADERS for name in loader.tables]


def test_statements_query_warehouse_tables_and_persist_created_tables(spark, target):
    warehouse = Warehouse(spark, target)
    databases = spark.catalog.listDatabases()
    warehouse.table("numbers").replace(spark.range(5))
    for min_id in (1, 3):
        run_statement(
            warehouse,
            "CREATE TABLE large AS SELECT id FROM numbers WHERE id >= :least",
            {"least": min_id},
        )
    assert to_sorted_tuples(
        run_statement(warehouse, "SELECT sum(id) FROM large", {})
    ) == [(7,)]
    warehouse.quarantine("odd name").replace(spark.range(1))
    assert to_sorted_tuples(
        run_statement(warehouse, "TABLE `odd name_quarantine`", {})
    ) == [(0,)]
    with pytest.raises(AnalysisException):
        run_statement(warehouse, "SELECT absent FROM numbers", {})
    assert (
        not spark.catalog.tableExists("numbers")
        and spark.catalog.listDatabases() == databases
    )


def test_statements_commit_table_changes_atomically(spark, target):
    warehouse = Warehouse(spark, target)
    table = warehouse.table("numbers")
    snapshot_df = table.replace(spark.range(3))

    def execute_and_read(statement: str) -> tuple[int, list[int]]:
        ((_, version),) = to_sorted_tuples(
            run_statement(warehouse, statement, {"step": 10})
        )
        return version, [number for (number,) in to_sorted_tuples(table.read())]

    with pytest.raises(Exception, match="midway"):
        execute_and_read(
            "INSERT OVERWRITE numbers SELECT if(id < 2, id, raise_error('midway')) FROM range(3)"
        )
    with pytest.raises(AnalysisException):
        execute_and_read("WITH pair AS (SELECT 1, 2) INSERT INTO numbers TABLE pair")
    assert execute_and_read(
        "-- more\ninsert into `Numbers` VALUES (:step), (NULL);"
    ) == (2, [None, 0, 1, 2, 10])
    assert execute_and_read(
        "INSERT OVERWRITE TABLE numbers SELECT id + :step FROM numbers"
    ) == (3, [None, 10, 11, 12, 20])
    assert execute_and_read(
        "DELETE FROM numbers WHERE id % :step = 0 -- round ones"
    ) == (4, [None, 11, 12])
    assert (
        run_statement(
            warehouse, "CREATE TABLE IF NOT EXISTS numbers AS SELECT 1 AS id", {}
        ).count()
        == 3
    )
    assert execute_and_read("TRUNCATE TABLE numbers") == (5, [])
    for _ in range(2):
        run_statement(warehouse, "DROP TABLE IF EXISTS numbers", {})
    assert warehouse.contents() == {} and snapshot_df.count() == 3


@pytest.mark.parametrize(
    "statement",
    [
        "UPDATE days SET id = 1",
        "CREATE VIEW v AS TABLE days",
        "DROP TABLE absent",
        "INSERT INTO days VALUES (1)",
    ],
)
def test_rejects_unsupported_or_invalid_statements(spark, target, statement):
    Warehouse(spark, target).table("days").update(spark.range(1), "monday")
    with pytest.raises(LoadError):
        run_statement(Warehouse(spark, target), statement, {})


def test_strict_refresh_preserves_existing_table_after_failed_scan(
    spark, landing, target
):
    landing.add("san_pages", endpoint="groups", http_status=503)
    Warehouse(spark, target).table("san_report").replace(spark.range(3))
    with pytest.raises(LoadError, match="failed: san_report"):
        full_refresh(
            spark, landing.write(), target, loaders=["san_report"], strict=True
        )
    assert Warehouse(spark, target).table("san_report").row_count() == 3


def test_update_reads_original_values_and_is_atomic(spark, target):
    warehouse = Warehouse(spark, target)
    table = warehouse.table("pairs")
    rows = [(1, 2, "x"), (1, 2, "x"), (None, 2**60 + 1, "y")]
    table.replace(spark.createDataFrame(rows, "a bigint, b bigint, `c,d` string"))
    swap_statement = """UPDATE pairs AS p SET p.a = b, -- where, set
              B = (SELECT min(a) FROM pairs WHERE a > 0) * 1D,
              `c,d` = concat('it\\'s, WHERE (', :where) WHERE p.a = 1;"""
    run_statement(warehouse, swap_statement, {"where": "!"})
    expected = [(None, 2**60 + 1, "y"), *[(2, 1, "it's, WHERE (!")] * 2]
    assert to_sorted_tuples(table.read()) == expected
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        run_statement(warehouse, "UPDATE pairs SET a = `c,d`", {})
    for clauses in (
        "SET absent = 1",
        "SET a = 1, A = 2",
        "WHERE a = 1",
        "JOIN others SET a = 1",
    ):
        with pytest.raises(LoadError if clauses.startswith("SET") else ParseException):
            run_statement(warehouse, f"UPDATE pairs {clauses}", {})
    assert table.version() == 2 and to_sorted_tuples(table.read()) == expected
    run_statement(warehouse, "DELETE FROM pairs p WHERE p.a IS NULL", {})
    run_statement(warehouse, "update pairs set `c,d` = NULL", {})
    assert to_sorted_tuples(table.read()) == [(2, 1, None)] * 2


def test_statements_support_spark_sql_syntax_variants(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.table("t").replace(spark.range(2).selectExpr("id", "'old' AS v"))
    for statement in [
        "WITH x AS (SELECT id + 2 AS id, '🙂' AS v FROM t) INSERT INTO t SELECT * FROM x",
        "DELETE FROM t WHERE id = 0; -- tidy up",
        "UPDATE /* fix /* nested */ 🙂 */ t SET v='a' WHERE id=1",
        "INSERT /* one more */ INTO t SELECT /*+ REPARTITION(1) */ 7, 'h'",
        "INSERT INTO`t`BY NAME SELECT 'n' AS v, :id AS id",
        "WITH doomed AS (SELECT 3 AS id) DELETE FROM t WHERE EXISTS (SELECT * FROM doomed WHERE doomed.id = t.id)",
    ]:
        run_statement(warehouse, statement, {"id": 8})
    assert to_sorted_tuples(warehouse.table("t").read()) == [
        (1, "a"),
        (2, "🙂"),
        (7, "h"),
        (8, "n"),
    ]


def test_user_statements_run_in_order_and_stop_at_first_failure(spark, landing, target):
    landing.export("nas", NAS_HEADER + "/a\n/b")
    statements = [
        "DELETE FROM nas_report WHERE share_path = :path",
        "DELETE FROM absent",
        "DROP TABLE nas_report",
    ]
    with pytest.raises(LoadError, match="absent"):
        table_change_statements(
            spark, landing.write(), target, statements, {"path": "/a"}
        )
    assert to_sorted_tuples(
        Warehouse(spark, target).table("nas_report").read().select("share_path")
    ) == [("/b",)]
