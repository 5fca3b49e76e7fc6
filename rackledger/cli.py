"""Command-line interface: one subcommand per job, with its parameters as options, plus maintenance commands."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rackledger.catalog import jobs
from rackledger.errors import LoadError
from rackledger.plans.extraction import FILE_KINDS, land_files
from rackledger.plans.statements import run_statement
from rackledger.session import build_session
from rackledger.sinks.database import Database
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.backup_log import compact_jobs
from rackledger.sources.landing import Landing
from rackledger.streaming.running import TriggerConfig

log = logging.getLogger("rackledger")


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.run(build_session(options.master), options)
    except LoadError as error:
        log.error("%s", error)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rackledger",
        epilog="@FILE reads arguments from a file, one per line, which keeps a login off the command line.",
        fromfile_prefix_chars="@",
    )
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet, in place of printing it",
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="the number of rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, description: str, handler: Callable
    ) -> argparse.ArgumentParser:
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name, help=summary, description=description, parents=[common_parser]
        )
        command.set_defaults(run=handler)
        return command

    land = add_command("land", "Add dropped files to a landing folder.", _run_land)
    land.add_argument("source", help="the landing folder")
    land.add_argument("kind", choices=FILE_KINDS)
    land.add_argument("path", help="a file, a folder or a pattern")

    compact = add_command(
        "compact",
        "Store the last line of each backup job, to speed the analyses up.",
        _run_compact,
    )
    compact.add_argument("source", help="the landing folder")

    sql = add_command(
        "sql", "Run one Spark SQL statement on the stored tables.", _run_sql
    )
    sql.add_argument("target", help="the folder of the stored tables")
    sql.add_argument("statement")
    sql.add_argument("--parameters", type=json.loads, default={}, help="a JSON object")

    execute = add_command(
        "execute",
        "Run statements in a relational database, in one transaction.",
        _run_execute,
    )
    execute.add_argument("jdbc_url")
    execute.add_argument("statements", nargs="+", help="in the database's own dialect")

    for name, job in jobs().items():
        command = add_command(name, inspect.getdoc(job), _run_job)
        command.add_argument("source", help="the landing folder")
        for parameter in _get_job_parameters(job):
            _add_option(command, parameter.name, parameter.default)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(command: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    match default:
        case TriggerConfig():
            command.add_argument("--files-per-batch", type=int)
            command.add_argument(
                "--poll-seconds",
                type=int,
                help="keep running and look for files this often",
            )
        case bool():
            command.add_argument(flag, action="store_true")
        case tuple():
            command.add_argument(flag, nargs="+", default=default)
        case Mapping():
            command.add_argument(
                flag, type=json.loads, default=default, help="a JSON object"
            )
        case date():
            command.add_argument(
                flag,
                type=type(default).fromisoformat,
                default=default,
                help="%(default)s",
            )
        case int() | float():
            command.add_argument(
                flag, type=type(default), default=default, help="%(default)s"
            )
        case _:
            command.add_argument(
                flag, type=json.loads if name == "parameters" else str, default=default
            )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job, args = jobs()[options.command], vars(options)
    args["pace"] = TriggerConfig(args.get("files_per_batch"), args.get("poll_seconds"))
    return job(
        spark,
        options.source,
        **{param.name: args[param.name] for param in _get_job_parameters(job)},
    )


def _run_land(spark: SparkSession, options: argparse.Namespace) -> None:
    land_files(Landing(spark, options.source), options.kind, options.path)


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    compact_jobs(Landing(spark, options.source))


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_statement(
        Warehouse(spark, options.target), options.statement, options.parameters
    )


def _run_execute(spark: SparkSession, options: argparse.Namespace) -> None:
    Database(spark, options.jdbc_url).execute(*options.statements)
