"""Monitor money transfers on Apache Spark."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from txmetrics.cli import batch, streams
from txmetrics.cli.options import Commands
from txmetrics.sources.versioned import tidy_versions


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    parser = ArgumentParser(prog="txmetrics", description=__doc__)
    commands = Commands(parser)
    streams.register(commands)
    batch.register_commands(commands)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txmetrics").setLevel(logging.INFO)
    with tidy_versions():
        args.command(args)
