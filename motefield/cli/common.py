"""Option parsing and output helpers shared by the CLI commands."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, _SubParsersAction
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from motefield.functions.aqi import STANDARD_SCALE, AqiScale
from motefield.session import build_session
from motefield.sources.dataset import TABLE_SCHEMAS
from motefield.streaming.job import TRIGGER_SECONDS, StreamJob

Settings = TypeVar("Settings")
Command = Callable[[SparkSession, Namespace], int | None]
Commands = _SubParsersAction

_USAGE_ERROR = 2


def create_command_parser(
    program: str, description: str
) -> tuple[ArgumentParser, Commands]:
    """Return a top-level parser and the subparsers action used to register commands."""
    parser = ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master",
        help="Spark master; by default the one given to spark-submit, or this machine",
    )
    return parser, parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )


def run_command(
    parser: ArgumentParser, argv: Sequence[str] | None, spark: SparkSession | None
) -> int:
    """Run the command given in ``argv`` and return its exit status. User errors are reported as a single line."""
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("motefield").setLevel(logging.INFO)
    try:
        return options.run(spark or build_session(options.master), options) or 0
    except (AnalysisException, ValueError) as exc:
        parser.exit(_USAGE_ERROR, f"{parser.prog}: {str(exc).splitlines()[0]}\n")


def add_command(
    subparsers: Commands, run: Command, **path_options: str
) -> ArgumentParser:
    """Register a subcommand using the name and docstring of ``run``, with a required option per ``path_options`` key."""
    parser = subparsers.add_parser(
        run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
    )
    parser.set_defaults(run=run)
    for name, help_text in path_options.items():
        parser.add_argument(f"--{name}", required=True, metavar="PATH", help=help_text)
    return parser


def add_settings_options(parser: ArgumentParser, settings_cls: type) -> None:
    """Add an option for each field of a dataclass of numeric settings."""
    group = parser.add_argument_group("settings", settings_cls.__doc__.replace("`", ""))
    for field in fields(settings_cls):
        flag = f"--{field.name.replace('_', '-')}"
        group.add_argument(
            flag,
            type=type(field.default),
            default=field.default,
            help="default: %(default)s",
        )


def settings_from_options(settings_cls: type[Settings], options: Namespace) -> Settings:
    """Build a settings dataclass from the options added by :func:`add_settings_options`."""
    return settings_cls(
        **{field.name: getattr(options, field.name) for field in fields(settings_cls)}
    )


def add_scale_options(parser: ArgumentParser) -> None:
    """Add the options that control how dust concentrations map to AQI values."""
    group = parser.add_argument_group("air-quality index")
    group.add_argument(
        "--bands",
        metavar="PATH",
        help="a band table to use instead of the standard bands",
    )
    group.add_argument(
        "--continuous", action="store_true", help="close the gaps between the bands"
    )
    group.add_argument(
        "--swapped", action="store_true", help="read P1 as PM10 and P2 as PM2.5"
    )


def scale_from_options(spark: SparkSession, options: Namespace) -> AqiScale:
    """Build the AQI scale from the options added by :func:`add_scale_options`."""
    scale = (
        AqiScale.from_table(read_input(spark, options.bands, "aqi_bands"))
        if options.bands
        else STANDARD_SCALE
    )
    return scale.with_rule(continuous=options.continuous, swapped=options.swapped)


def add_trigger_options(
    parser: ArgumentParser, default_seconds: float = TRIGGER_SECONDS
) -> None:
    """Add mutually exclusive trigger options: run at a fixed interval, or process the available input and stop."""
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--every",
        type=float,
        default=default_seconds,
        help="seconds between looks at the input (default: %(default)s)",
    )
    group.add_argument(
        "--drain", action="store_true", help="process what has arrived, then stop"
    )


def run_stream(job: StreamJob, streams: list[DataFrame], options: Namespace) -> None:
    """Run a streaming job using the options added by :func:`add_trigger_options`."""
    if options.drain:
        job.drain(*streams)
    else:
        job.start(*streams, every_seconds=options.every).awaitTermination()


def add_output_option(parser: ArgumentParser) -> None:
    """Add the ``--out`` option, which saves the result instead of showing it."""
    parser.add_argument(
        "--out",
        metavar="PATH",
        help="new Parquet folder for the result; else its start is shown",
    )


def write_or_show(df: DataFrame, options: Namespace) -> None:
    """Write ``df`` as Parquet if ``--out`` is set (see :func:`add_output_option`), otherwise show it."""
    if options.out:
        df.write.parquet(options.out)
    else:
        df.show(truncate=60)


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the schema of the named input table."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
