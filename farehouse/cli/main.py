"""Parse CLI arguments, start Spark, run one command and display or write its result."""

import argparse
import logging
from collections.abc import Sequence

from farehouse.cli.commands import COMMANDS
from farehouse.errors import JobError
from farehouse.lake import Lake
from farehouse.session import build_session

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--root", required=True, help="the storage root of the lake")
    common.add_argument(
        "--bronze", help="monthly folders to use instead of ROOT/bronze/trips"
    )
    common.add_argument("--silver", help="a table to use instead of ROOT/silver/trips")
    common.add_argument("--output", help="store the result in this new Parquet folder")
    common.add_argument(
        "--show", type=int, default=300, help="result rows to print otherwise"
    )

    parser = argparse.ArgumentParser(
        prog="farehouse", description="Run a job on a lake of cab trips."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command and return an exit code so that schedulers can detect failures."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    lake = Lake(
        build_session(f"farehouse {args.command}"), args.root, args.bronze, args.silver
    )
    try:
        result_df = COMMANDS[args.command].run(lake, args)
    except JobError as error:
        log.error("%s", error)
        return 1
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.orderBy(result_df.columns[:3]).show(args.show, truncate=60)
    return 0
