"""Commands for monitoring the dashboard's server fleet and reporting on its load tests."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from motefield.cli import common
from motefield.plans.fleet import logs, metrics
from motefield.plans.fleet.scaling import ScalingPolicy, compute_scaling_decisions
from motefield.plans.loadtest.latency import LatencyObjectives, write_report
from motefield.sources.group_logs import GroupLogs
from motefield.streaming.replay import read_inbox_stream
from motefield.streaming.sampler import FleetSampler

_GROUP_LOGS_HELP = "folder with a log for each group"
_METRICS_HELP = "Parquet table of metric points"


def add_commands(subparsers: common.Commands) -> None:
    """Register this module's subcommands."""
    common.add_command(
        subparsers,
        sample_fleet,
        polls="Parquet table of instance listings",
        metrics=_METRICS_HELP,
        log="folder of the log",
    )

    inbox_options = {
        "polls": "folder in which listings arrive",
        "metrics": "folder in which metric points arrive",
    }
    parser = common.add_command(
        subparsers,
        watch_fleet,
        **inbox_options,
        logs=_GROUP_LOGS_HELP,
        state="folder for the progress",
    )
    parser.add_argument(
        "--final",
        action="store_true",
        help="with --drain: no more points will come, so log all polls",
    )
    common.add_trigger_options(parser, FleetSampler.trigger_seconds)
    common.add_output_option(
        common.add_command(subparsers, group_markers, logs=_GROUP_LOGS_HELP)
    )

    parser = common.add_command(
        subparsers,
        log_markers,
        logs="CSV log file or folder",
        out="new folder for plot data",
    )
    parser.add_argument(
        "--one-log",
        action="store_true",
        help="the files are parts of one log, as from sample-fleet",
    )

    parser = common.add_command(subparsers, scaling, metrics=_METRICS_HELP)
    common.add_settings_options(parser, ScalingPolicy)
    common.add_output_option(parser)

    parser = common.add_command(
        subparsers,
        load_report,
        requests="Parquet table of requests",
        out="new JSON folder",
    )
    common.add_settings_options(parser, LatencyObjectives)


def sample_fleet(spark: SparkSession, options: Namespace) -> None:
    """Append instance states and trailing load metrics to the CSV log."""
    polls = common.read_input(spark, options.polls, "fleet_polls")
    metrics.write_fleet_log(
        polls, common.read_input(spark, options.metrics, "fleet_metrics"), options.log
    )


def watch_fleet(spark: SparkSession, options: Namespace) -> None:
    """Append to each group's CSV log as Parquet files arrive. Rerun the command to resume from the checkpoint."""
    job = FleetSampler(spark, options.state, options.logs)
    inboxes = zip((options.polls, options.metrics), job.inputs)
    common.run_stream(
        job,
        [read_inbox_stream(spark, inbox_dir, source) for inbox_dir, source in inboxes],
        options,
    )
    if options.final:
        job.finish()


def group_markers(spark: SparkSession, options: Namespace) -> None:
    """Extract start and stop markers from the logs written by watch-fleet."""
    common.write_or_show(
        logs.build_group_markers(GroupLogs(spark, options.logs)), options
    )


def log_markers(spark: SparkSession, options: Namespace) -> None:
    """Extract each instance's CPU time series and start and stop markers from CSV logs."""
    reader = logs.read_log_parts if options.one_log else logs.read_logs
    logs.write_plot_data(reader(spark, options.logs), options.out)


def scaling(spark: SparkSession, options: Namespace) -> None:
    """Apply a scaling policy to recorded CPU load."""
    metric_points = common.read_input(spark, options.metrics, "fleet_metrics")
    common.write_or_show(
        compute_scaling_decisions(
            metric_points, common.settings_from_options(ScalingPolicy, options)
        ),
        options,
    )


def load_report(spark: SparkSession, options: Namespace) -> int:
    """Check load-test runs against latency objectives. Exit with status 1 if any run fails."""
    requests = common.read_input(spark, options.requests, "load_requests")
    runs = write_report(
        requests, options.out, common.settings_from_options(LatencyObjectives, options)
    )
    failed_count = runs.filter("NOT passed").count()
    print(f"{runs.count() - failed_count} runs passed, {failed_count} failed")
    return int(failed_count > 0)
