"""Ingestion and maintenance commands for the record store."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from motefield.cli import common
from motefield.plans.feed.polls import unpack_polls
from motefield.plans.store import archive, delivery, maintenance, recovery, retention
from motefield.plans.store.ingest import Ingest
from motefield.sources.batch_sink import FolderSink
from motefield.sources.feed import read_polls, read_snapshots, stream_polls
from motefield.sources.files import FileSystem
from motefield.sources.store import RecordStore, read_records
from motefield.streaming.ingest import IngestService, LandingIngestService
from motefield.streaming.replay import read_inbox_stream

_STORE_HELP = "folder of the record store"
_FEED_HELP = "folder in which the feed lands"
_ARCHIVE_HELP = "Parquet export of an older store"
_MEBIBYTE = 1024 * 1024


def add_commands(subparsers: common.Commands) -> None:
    """Register this module's subcommands."""
    common.add_command(
        subparsers,
        adopt,
        records="Parquet table of existing records",
        store=_STORE_HELP,
    )

    parser = common.add_command(subparsers, ingest, feed=_FEED_HELP, store=_STORE_HELP)
    parser.add_argument(
        "--snapshots",
        action="store_true",
        help="the files are bare responses, one per file",
    )
    common.add_scale_options(parser)
    _add_sink_options(parser)

    parser = common.add_command(
        subparsers,
        ingest_service,
        feed=_FEED_HELP,
        store=_STORE_HELP,
        state="folder for the progress",
    )
    parser.add_argument(
        "--parsed",
        action="store_true",
        help="the files are Parquet tables of parsed readings",
    )
    common.add_trigger_options(parser)
    common.add_scale_options(parser)
    _add_sink_options(parser)

    parser = common.add_command(
        subparsers,
        deliver,
        store=_STORE_HELP,
        outcomes="folder of the table of outcomes",
    )
    _add_sink_options(parser, required=True)

    parser = common.add_command(
        subparsers, recover, feed="folder of the kept feed", store=_STORE_HELP
    )
    parser.add_argument(
        "--parsed",
        action="store_true",
        help="the files are Parquet tables of parsed readings",
    )
    common.add_scale_options(parser)

    parser = common.add_command(subparsers, expire, store=_STORE_HELP)
    parser.add_argument(
        "--raw-days",
        type=int,
        default=retention.RAW_RETENTION_DAYS,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--today",
        type=date.fromisoformat,
        metavar="DAY",
        help="default: the day of the latest record",
    )
    common.add_scale_options(parser)

    common.add_command(
        subparsers,
        merge_archive,
        archive=_ARCHIVE_HELP,
        store=_STORE_HELP,
        report="new folder for the report",
    )
    common.add_scale_options(
        common.add_command(
            subparsers, apply_corrections, archive=_ARCHIVE_HELP, store=_STORE_HELP
        )
    )
    common.add_scale_options(
        common.add_command(
            subparsers, backfill, store=_STORE_HELP, target="folder of the indexed copy"
        )
    )

    parser = common.add_command(subparsers, compact, store=_STORE_HELP)
    parser.add_argument(
        "--file-mib",
        type=int,
        default=maintenance.TARGET_FILE_BYTES // _MEBIBYTE,
        help="default: %(default)s",
    )


def _add_sink_options(parser: ArgumentParser, required: bool = False) -> None:
    parser.add_argument(
        "--sink",
        required=required,
        metavar="PATH",
        help="folder that takes the records in batches",
    )
    common.add_settings_options(parser, delivery.DeliveryPolicy)


def _build_outbox(
    spark: SparkSession, options: Namespace, outcome_dir: str
) -> delivery.Outbox:
    sink = FolderSink(FileSystem(spark, options.sink).uri(options.sink), levels=2)
    return delivery.Outbox(
        spark,
        outcome_dir,
        sink,
        common.settings_from_options(delivery.DeliveryPolicy, options),
    )


def _build_ingest_job(spark: SparkSession, options: Namespace) -> Ingest:
    outbox = (
        _build_outbox(spark, options, f"{options.store}/deliveries")
        if options.sink
        else None
    )
    return Ingest(
        spark, options.store, common.scale_from_options(spark, options), outbox=outbox
    )


def adopt(spark: SparkSession, options: Namespace) -> None:
    """Initialize a store from existing records, which are read in place and never modified."""
    RecordStore.writable_copy(spark, options.records, options.store)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest new files in the feed directory as a single snapshot and show row counts by stage and outcome."""
    job = _build_ingest_job(spark, options)
    previous_version = job.outcomes.version()
    job.add_files(options.feed, read_snapshots if options.snapshots else read_polls)
    outcomes = job.outcomes.read_folders(
        [write.folder for write in job.outcomes.writes_since(previous_version)]
    )
    outcomes.groupBy("stage", "outcome").sum("row_count").toDF(
        "stage", "outcome", "rows"
    ).sort("stage").show()


def ingest_service(spark: SparkSession, options: Namespace) -> None:
    """Ingest each polling cycle as it arrives. Rerun the command to resume from the checkpoint."""
    job = _build_ingest_job(spark, options)
    if options.parsed:
        service = IngestService(job, options.state)
        feed_stream = read_inbox_stream(spark, options.feed, *IngestService.inputs)
    else:
        service = LandingIngestService(job, options.state)
        feed_stream = stream_polls(spark, options.feed)
    common.run_stream(service, [feed_stream], options)


def deliver(spark: SparkSession, options: Namespace) -> int:
    """Send all records to a sink directory in small batches. Exit with status 1 if a batch fails; rerun to resume."""
    records = delivery.to_sink_records(read_records(spark, options.store))
    store_version = RecordStore(spark, options.store).version()
    try:
        outcomes = _build_outbox(spark, options, options.outcomes).send(
            records, "all", edition=store_version
        )
    except delivery.UndeliveredBatches as exc:
        print(exc)
        return 1
    print(f"{outcomes.count()} batches delivered")
    return 0


def recover(spark: SparkSession, options: Namespace) -> None:
    """Append valid readings from the retained feed that ingestion dropped as late data."""
    if options.parsed:
        readings = common.read_input(spark, options.feed, "feed_readings")
    else:
        readings = unpack_polls(read_polls(spark, options.feed))
    store = RecordStore(spark, options.store)
    recovered_count = recovery.recover_late_readings(
        readings, store, common.scale_from_options(spark, options)
    )
    print(f"{recovered_count} records recovered")


def expire(spark: SparkSession, options: Namespace) -> None:
    """Replace expired records with daily summaries, keeping each sensor's latest record."""
    retention_manager = retention.RetentionManager(
        spark, options.store, common.scale_from_options(spark, options)
    )
    print(
        f"{len(retention_manager.expire(options.raw_days, options.today))} days summarised"
    )


def merge_archive(spark: SparkSession, options: Namespace) -> None:
    """Insert archive records missing from the store, and report why the rest were rejected."""
    archive_records = common.read_input(spark, options.archive, "archive_records")
    report = archive.merge_first_writer_wins(
        archive_records, RecordStore(spark, options.store), options.report
    )
    report.groupBy("outcome").count().show()


def apply_corrections(spark: SparkSession, options: Namespace) -> None:
    """Upsert the newest version of each archive record into the store."""
    archive_records = common.read_input(spark, options.archive, "archive_records")
    upserted_count = archive.apply_corrections(
        archive_records,
        RecordStore(spark, options.store),
        common.scale_from_options(spark, options),
    )
    print(f"{upserted_count} records inserted or updated")


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Write a copy of the store with the AQI recomputed for every record."""
    maintenance.backfill_aqi(
        read_records(spark, options.store),
        options.target,
        common.scale_from_options(spark, options),
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the store's daily partitions that contain too many small files."""
    compacted_days = maintenance.compact(
        RecordStore(spark, options.store), options.file_mib * _MEBIBYTE
    )
    print(f"{len(compacted_days)} days compacted")
