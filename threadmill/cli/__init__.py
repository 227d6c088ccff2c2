"""Command-line interface. Each subcommand builds the arguments for a job and runs it."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from threadmill.cli import dumps, streams, tables
from threadmill.session import get_session

# Maps each command name to its handler, followed by the functions that add its option groups.
COMMANDS = dumps.COMMANDS | tables.COMMANDS | streams.COMMANDS


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = ArgumentParser(
        prog="threadmill", description="Turn site dumps into user activity tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *option_groups) in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("threadmill").setLevel(logging.INFO)
    return args.run(spark or get_session(), args) or 0
