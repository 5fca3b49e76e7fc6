"""Apply one corpus operator to its input table in a corpus folder, and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from rackledger.llm import queries
from rackledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rackledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            query.__module__ == queries.__name__
            and "source" in inspect.signature(query).parameters
        ):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument("source", help="the corpus folder")
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
