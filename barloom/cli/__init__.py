"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from barloom.cli.commands import COMMANDS
from barloom.cli.options import OPTIONS, Inputs
from barloom.plans.statements import RejectedStatementError
from barloom.queries.catalog import QUERIES
from barloom.session import build_session
from barloom.sources.scratch import scratch_scope

# Errors caused by user input, reported with a message rather than a traceback.
_USER_ERRORS = (
    argparse.ArgumentTypeError,
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="barloom", description="Stock price history on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*options, "--show", "--save"):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    spark = build_session()
    handler, _ = COMMANDS[args.command]
    with scratch_scope(spark):
        try:
            result_df = handler(args, Inputs(spark, args))
        except RejectedStatementError as error:
            parser.exit(1, f"barloom: refused, because {error}\n")
        except _USER_ERRORS as user_error:
            parser.exit(2, f"barloom: {str(user_error).splitlines()[0]}\n")
        if args.save:
            result_df.write.parquet(args.save)
            result_df = spark.read.parquet(args.save)
        result_df.show(args.show, truncate=80)
