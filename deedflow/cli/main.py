"""Parse command-line arguments and run the subcommand. Errors cause a non-zero exit status."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from deedflow.cli import locations, reports, streams, writes
from deedflow.cli.command import Call
from deedflow.session import get_or_create_session
from deedflow.sources.scratch import temporary_scratch


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "deedflow", description="Load and check a housing register."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*writes.COMMANDS, *streams.COMMANDS, *reports.COMMANDS):
        description = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name,
            help=description.splitlines()[0],
            description=description,
            epilog=locations.HELP,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
        subparser.add_argument(
            "--connections", metavar="FILE", help="INI file of databases"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand specified in ``argv``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("deedflow").setLevel(logging.INFO)
    databases = locations.read_connections(args.connections) if args.connections else {}
    spark = get_or_create_session(f"deedflow {args.command.name}")
    ctx = Call(spark, args, databases)
    ctx.require_new_output()
    with temporary_scratch(spark):
        args.command.run(ctx)
