"""Extract a SQL statement's operation and target table using Spark's own parser.

Spark parses UPDATE and DELETE but cannot run them on Parquet. Its syntax tree preserves the original text of their
clauses, which a caller can use to build a query for the table's contents after the statement.
"""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from rackledger.errors import LoadError

# Maps Spark grammar rule names to statement verbs.
_VERBS = {
    "StatementDefault": "read",
    "Explain": "read",
    "CreateTable": "create",
    "InsertIntoTable": "insert",
    "InsertOverwriteTable": "overwrite",
    "UpdateTable": "update",
    "DeleteFromTable": "delete",
    "TruncateTable": "truncate",
    "DropTable": "drop",
}


@dataclass(frozen=True)
class ParsedStatement:
    """A statement's ``verb``, its target ``table``, and the text before and after the table name (``around_table``).

    ``is_conditional`` is true for IF EXISTS or IF NOT EXISTS. An UPDATE or DELETE has a ``condition``, and may have a
    ``with_clause``, an ``alias`` and (column, value) ``assignments``. All are SQL text except the column names.
    """

    verb: str
    table: str | None = None
    around_table: tuple[str, str] = ("", "")
    is_conditional: bool = False
    with_clause: str = ""
    alias: str = ""
    condition: str = "true"
    assignments: tuple[tuple[str, str], ...] = ()


def parse_statement(spark: SparkSession, statement: str) -> ParsedStatement:
    """Parse a single statement. Spark's syntax errors propagate, and unsupported statements raise ``LoadError``."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    parser.parsePlan(statement)

    def get_text(node: JavaObject | None) -> str:
        return statement[_source_span(node)] if node else ""

    def parse_identifier(node: JavaObject) -> list[str]:
        parts = parser.parseMultipartIdentifier(get_text(node))
        return [parts.apply(i) for i in range(parts.size())]

    node, with_clause = _parse_syntax_tree(spark, statement), ""
    if _rule_name(node) == "DmlStatement":
        node, with_clause = node.dmlStatementNoWith(), get_text(node.ctes())
    if _rule_name(node) == "SingleInsertQuery":
        node = node.insertInto()
    verb = (
        "read"
        if _rule_name(node).startswith(("Show", "Describe"))
        else _VERBS.get(_rule_name(node))
    )
    if verb is None or verb == "truncate" and node.partitionSpec():
        raise LoadError(
            "only queries, CREATE TABLE, and INSERT, UPDATE, DELETE, TRUNCATE or DROP of a table can run"
        )
    if verb in ("read", "create"):
        return ParsedStatement(
            verb,
            is_conditional=verb == "create" and bool(node.createTableHeader().EXISTS()),
        )

    *database, table = parse_identifier(node.identifierReference())
    if database:
        raise LoadError(f"stored tables have no database; write {table} alone")
    table_span = _source_span(node.identifierReference())
    if verb not in ("update", "delete"):
        around_table = statement[: table_span.start], statement[table_span.stop :]
        return ParsedStatement(
            verb,
            table,
            around_table,
            is_conditional=verb == "drop" and bool(node.EXISTS()),
        )
    assignments = (
        node.setClause().assignmentList().assignment() if verb == "update" else []
    )
    return ParsedStatement(
        verb,
        table,
        with_clause=with_clause,
        alias=get_text(node.tableAlias().strictIdentifier()),
        condition=(
            get_text(node.whereClause().booleanExpression())
            if node.whereClause()
            else "true"
        ),
        assignments=tuple(
            (
                parse_identifier(assignment.multipartIdentifier())[-1],
                get_text(assignment.expression()),
            )
            for assignment in assignments
        ),
    )


def _parse_syntax_tree(spark: SparkSession, statement: str) -> JavaObject:
    antlr = spark._jvm.org.antlr.v4.runtime
    grammar = spark._jvm.org.apache.spark.sql.catalyst.parser
    lexer = grammar.SqlBaseLexer(
        grammar.UpperCaseCharStream(antlr.CharStreams.fromString(statement))
    )
    return (
        grammar.SqlBaseParser(antlr.CommonTokenStream(lexer))
        .singleStatement()
        .getChild(0)
    )


def _rule_name(node: JavaObject) -> str:
    return node.getClass().getSimpleName().removesuffix("Context")


def _source_span(node: JavaObject) -> slice:
    return slice(node.getStart().getStartIndex(), node.getStop().getStopIndex() + 1)
