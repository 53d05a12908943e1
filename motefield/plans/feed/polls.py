"""Classify poll responses and extract their readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.plans.feed.readings import flat_fields
from motefield.sources.feed import HTTP_OK, array_elements, with_readings
from motefield.sources.files import write_and_read_parquet

OK = "ok"


def _with_corrupt_lines(polls: DataFrame) -> DataFrame:
    """Move corrupt landing lines into ``body`` and flag them as ``damaged``. Polls that were never landed have none."""
    if "damaged" not in polls.columns:
        return polls.withColumn("damaged", F.lit(False))
    return polls.withColumns(
        {"body": F.coalesce("damaged", "body"), "damaged": F.col("damaged").isNotNull()}
    )


def _classify_poll(parsed_body_col: str) -> Column:
    status, body = F.col("http_status"), F.col("body")
    return (
        F.when(F.col("damaged"), "damaged_line")
        .when(status.isNull(), "no_response")
        .when(status != HTTP_OK, "http_error")
        .when(body.isNull() | (body == ""), "empty_body")
        .when(F.col(parsed_body_col).isNull(), "malformed")
        .otherwise(OK)
    )


def poll_outcomes(polls: DataFrame) -> DataFrame:
    """Return each poll's outcome (its first failure reason, or ``ok``), reading count and body size in bytes."""
    elements = F.when(F.col("http_status") == HTTP_OK, array_elements(F.col("body")))
    return (
        _with_corrupt_lines(polls)
        .withColumn("elements", elements)
        .select(
            "poll_id",
            "polled_at",
            _classify_poll("elements").alias("outcome"),
            F.coalesce(F.array_size("elements"), F.lit(0))
            .cast("long")
            .alias("readings"),
            F.coalesce(F.octet_length("body"), F.lit(0))
            .cast("long")
            .alias("body_bytes"),
        )
    )


def unpack_polls(polls: DataFrame) -> DataFrame:
    """Explode successful polls to one row per reading, keeping one row with ``outcome`` and ``body`` per failed poll.

    Both are produced in a single pass, so callers can split them without parsing any body twice.
    """
    return (
        with_readings(_with_corrupt_lines(polls))
        .withColumns(
            {
                "outcome": _classify_poll("readings"),
                "body": F.when(F.col("readings").isNull(), F.col("body")),
            }
        )
        .select(
            "*",
            F.posexplode(F.coalesce("readings", F.array(F.lit(None)))).alias(
                "place", "reading"
            ),
        )
        .select(
            "poll_id",
            "polled_at",
            "outcome",
            "body",
            (F.col("place") + 1).alias("element_no"),
            "reading.*",
        )
    )


def scan_polls(polls: DataFrame, output_dir: str) -> DataFrame:
    """Write flattened readings and failed polls (with their raw body) to ``output_dir``, partitioned by ``outcome``.

    Returns the readings from the ``outcome=ok`` partition.
    """
    flat_df = unpack_polls(polls).select(
        "poll_id",
        "element_no",
        F.col("id").alias("reading_id"),
        F.col("timestamp").alias("timestamp_text"),
        *flat_fields(),
        F.array_size("sensordatavalues").alias("measure_count"),
        "body",
        "outcome",
    )
    return (
        write_and_read_parquet(flat_df, output_dir, partition="outcome")
        .filter(F.col("outcome") == OK)
        .drop("body", "outcome")
    )
