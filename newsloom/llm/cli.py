"""Command-line interface that runs a corpus query on a directory of tables and writes the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from newsloom.llm import queries
from newsloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="newsloom.llm", description="Scores, filters and tokenises a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--inputs", required=True, help="the folder of corpus tables"
            )
            subparser.add_argument(
                "--output", required=True, help="a folder that does not exist yet"
            )
            subparser.add_argument(
                "--master", help="the Spark master, unless spark-submit sets it"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.inputs).write.parquet(args.output)
