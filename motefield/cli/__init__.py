"""Command-line interface. Each command parses its options, runs one library job and prints or saves the result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from motefield.cli import analyses, fleet, store
from motefield.cli.common import create_command_parser, run_command


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser, subparsers = create_command_parser(
        "motefield", "Air-quality and fleet analytics on Apache Spark."
    )
    for module in (store, fleet, analyses):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a SparkSession if none is provided."""
    return run_command(build_parser(), argv, spark)
