"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from shelfcast.cli import arrivals, forecasting, serving
from shelfcast.runtime.session import build_session

log = logging.getLogger("shelfcast")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "shelfcast", description="Retail demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in (*forecasting.COMMANDS, *serving.COMMANDS, *arrivals.COMMANDS):
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        for option in command.options:
            subparser.add_argument(option.flag, **option.settings)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the job failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(f"shelfcast {args.command}"), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
