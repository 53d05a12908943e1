"""Analytics commands for the dashboard, models, built-in queries and streaming tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from motefield.catalog import LIVE_JOBS, QUERIES
from motefield.cli import common
from motefield.plans.dashboard import panels, precomputed
from motefield.plans.models import forecast
from motefield.sources.store import read_records
from motefield.streaming.replay import read_inbox_stream

_RECORDS_HELP = "the record store, or a Parquet table of records"
_STATE_HELP = "folder for the job's progress and tables"


def add_commands(subparsers: common.Commands) -> None:
    """Register this module's subcommands."""
    parser = common.add_command(subparsers, dashboard, store=_RECORDS_HELP)
    parser.add_argument("--location", help="by default the one with the most records")
    _add_filter_options(parser)
    common.add_output_option(parser)

    parser = common.add_command(
        subparsers, export, store=_RECORDS_HELP, out="new CSV folder"
    )
    _add_filter_options(parser)
    common.add_output_option(
        common.add_command(subparsers, selectors, store=_RECORDS_HELP)
    )

    common.add_command(
        subparsers, train, store=_RECORDS_HELP, models="new folder for the models"
    )
    common.add_output_option(
        common.add_command(
            subparsers, outlook, store=_RECORDS_HELP, models="folder that train wrote"
        )
    )

    parser = common.add_command(subparsers, query, data="folder with the input tables")
    _add_choice_argument(parser, "query", QUERIES)
    common.add_output_option(parser)

    parser = common.add_command(subparsers, live, state=_STATE_HELP)
    _add_choice_argument(parser, "job", LIVE_JOBS)
    parser.add_argument(
        "--inbox",
        required=True,
        nargs="+",
        metavar="PATH",
        help="a folder for each input of the job",
    )
    common.add_trigger_options(parser)

    parser = common.add_command(subparsers, live_table, state=_STATE_HELP)
    _add_choice_argument(parser, "job", LIVE_JOBS)
    common.add_output_option(parser)


def _add_filter_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--measure",
        default=panels.AQI_MEASURE,
        help="a name that selectors lists (default: %(default)s)",
    )
    parser.add_argument(
        "--where",
        metavar="CONDITION",
        help="an SQL filter on the data panel, such as 'value >= 12'",
    )
    for bound in ("from", "to"):
        parser.add_argument(
            f"--{bound}",
            dest=f"time_{bound}",
            type=common.utc_time,
            metavar="TIME",
            help="included; UTC",
        )
    common.add_scale_options(parser)


def _add_choice_argument(parser: ArgumentParser, name: str, choices: dict) -> None:
    parser.add_argument(
        name, choices=choices, metavar=name.upper(), help="one of those listed below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{key:28}{choice.__doc__.splitlines()[0]}" for key, choice in choices.items()
    )


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Compute the five dashboard panels for a measure, a location and a time range."""
    records = read_records(spark, options.store)
    location = options.location or panels.get_busiest_location(records)
    selection = panels.Selection(
        options.measure, location, options.time_from, options.time_to, options.where
    )
    common.write_or_show(
        panels.build_all_panels(
            records, selection, common.scale_from_options(spark, options)
        ),
        options,
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Export a measure's values in a time range as CSV."""
    selection = panels.Selection(
        options.measure, None, options.time_from, options.time_to, options.where
    )
    scale = common.scale_from_options(spark, options)
    panels.export_csv(read_records(spark, options.store), selection, options.out, scale)


def selectors(spark: SparkSession, options: Namespace) -> None:
    """List the measures and locations that can be selected."""
    common.write_or_show(
        precomputed.get_selector_options(read_records(spark, options.store)), options
    )


def train(spark: SparkSession, options: Namespace) -> None:
    """Train and save the dust forecast and pollution warning models."""
    forecast.train_models(read_records(spark, options.store), options.models)


def outlook(spark: SparkSession, options: Namespace) -> None:
    """Predict each location's dust level (one-hour horizon) and pollution probability (six-hour horizon)."""
    common.write_or_show(
        forecast.predict_from_latest_hour(
            read_records(spark, options.store), options.models
        ),
        options,
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a data directory."""
    common.write_or_show(QUERIES[options.query](spark, options.data), options)


def live(spark: SparkSession, options: Namespace) -> None:
    """Update a streaming table from incoming Parquet files. Rerun the command to resume from the checkpoint."""
    job = LIVE_JOBS[options.job](spark, options.state)
    if len(options.inbox) != len(job.inputs):
        raise ValueError(
            f"{options.job} takes an inbox for each of: {', '.join(source.table for source in job.inputs)}"
        )
    streams = [
        read_inbox_stream(spark, inbox_dir, source)
        for inbox_dir, source in zip(options.inbox, job.inputs)
    ]
    common.run_stream(job, streams, options)


def live_table(spark: SparkSession, options: Namespace) -> None:
    """Read the current contents of a streaming table, whether or not its job is running."""
    common.write_or_show(LIVE_JOBS[options.job](spark, options.state).result(), options)
