"""Command-line interface. ``tillroll --help`` lists the jobs; each has its own ``--help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

import tillroll
from tillroll.cli.commands import COMMANDS
from tillroll.cli.options import OPTIONS, Run

# The CLI only prints a preview. The full result is in the warehouse or the output directory.
PREVIEW_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tillroll", description=tillroll.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (job, options) in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(tillroll.__name__).setLevel(logging.INFO)
    result_df = options.job(Run(options))
    if result_df is not None:
        result_df.show(PREVIEW_ROWS, truncate=False)
