"""Builders for test input rows. All sensors, locations and servers are fictional."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motefield.functions.aqi import PM10_BANDS, PM25_BANDS
from motefield.plans.statements import load_expected_sql
from motefield.sources.dataset import TABLE_SCHEMAS
from motefield.sources.schemas import MEASURE_GROUP
from tests.comparison import assert_same_rows, run_sql

BASE_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)


def timestamp_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def sensor_timestamp_at(seconds: int = 0) -> str:
    """Return :func:`timestamp_at` as a string in the sensor timestamp format."""
    return timestamp_at(seconds).strftime("%Y-%m-%d %H:%M:%S")


def make_reading(
    id: int,
    sensor: int | None,
    time: int | str | None,
    *measures,
    location=7,
    cycle=None,
    **location_fields,
) -> dict:
    """Build a feed reading. Each measure is a (name, value) pair or None; ``cycle`` is the poll time in seconds."""
    fields = {
        "id": id,
        "timestamp": sensor_timestamp_at(time) if isinstance(time, int) else time,
        "location": {
            "id": location,
            "country": "XA",
            "latitude": "1.0",
            "longitude": "2.0",
            "altitude": "3",
            **location_fields,
        },
        "sensor": {
            "id": sensor,
            "pin": "1",
            "sensor_type": {"id": 14, "manufacturer": "Maker", "name": "M-1"},
        },
        "sensordatavalues": [
            measure and dict(zip(("value_type", "value"), measure))
            for measure in measures
        ],
    }
    return fields if cycle is None else {**fields, "polled_at": timestamp_at(cycle)}


def make_poll(
    poll_id: int,
    body: list[dict] | str | None,
    status: int | None = 200,
    cycle: int = 0,
) -> dict:
    """Build a feed poll response. A list of readings is serialised as JSON."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    return {
        "poll_id": poll_id,
        "polled_at": timestamp_at(cycle),
        "http_status": status,
        "body": body_text,
    }


def make_record(sensor: str, time: float | datetime, **fields) -> dict:
    """Build a stored record with the dimensions of :func:`make_reading`, unless overridden by ``fields``."""
    return {
        "sensor_id": sensor,
        "location_id": "7",
        "country": "XA",
        "latitude": "1.0",
        "longitude": "2.0",
        "altitude": "3",
        "sensor_pin": "1",
        "sensor_type_id": "14",
        "sensor_type_manufacturer": "Maker",
        "sensor_type_name": "M-1",
        "measure_name": MEASURE_GROUP,
        "event_time": time if isinstance(time, datetime) else timestamp_at(time),
        **fields,
    }


def make_archive_record(
    row_id: int, sensor: str, time: int | str | None, **fields
) -> dict:
    """Build a row from a legacy store export."""
    time_text = (
        f"{sensor_timestamp_at(time)}.000000000" if isinstance(time, int) else time
    )
    return make_record(sensor, 0, row_id=row_id, time_text=time_text, **fields)


def make_fleet_poll(
    poll_id: int, seconds: float, *reservations: list | None, group: str = "web"
) -> dict:
    """Build a server group poll. Each reservation is a list of (instance, state) pairs; a list or pair may be None."""

    def make_reservation(entries: list | None) -> dict:
        instances = [
            entry and {"instance_id": entry[0], "state": {"name": entry[1]}}
            for entry in entries or []
        ]
        return {"instances": None if entries is None else instances}

    return {
        "poll_id": poll_id,
        "polled_at": timestamp_at(seconds),
        "group_name": group,
        "reservations": [make_reservation(entries) for entries in reservations],
    }


def make_metric_point(
    instance: str,
    seconds: float,
    value: float | None,
    name="cpu_usage_user",
    delay=0.0,
    group="web",
) -> dict:
    """Build a metric point that arrived ``delay`` seconds after it was measured."""
    return {
        "instance_id": instance,
        "group_name": group,
        "metric_name": name,
        "ts": timestamp_at(seconds),
        "value": value,
        "received_at": timestamp_at(seconds + delay),
    }


def make_request(
    request_id: int,
    seconds: float,
    latency: float | None,
    run: int = 1,
    user: int = 1,
    **fields,
) -> dict:
    """Build a load test request. A ``latency`` of None represents a timeout."""
    return {
        "request_id": request_id,
        "run_id": run,
        "group_name": "web",
        "user_id": user,
        "endpoint": "/",
        "ts": timestamp_at(seconds),
        "latency_ms": latency,
        "status_code": None if latency is None else 200,
        **fields,
    }


class DataFolder:
    """A directory of test input tables, seeded with the standard AQI bands."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.path = str(folder)
        folder.mkdir()
        bands_by_type = {"P1": PM25_BANDS, "P2": PM10_BANDS}
        bands = [
            {"value_type": name, **band._asdict()}
            for name in bands_by_type
            for band in bands_by_type[name]
        ]
        self.write("aqi_bands", bands)

    def file(self, table: str) -> str:
        """Return the path of a table's Parquet file."""
        return f"{self.path}/{table}.parquet"

    def write(
        self, table: str, rows: Sequence[dict | tuple], schema: str | None = None
    ) -> DataFrame:
        """Write a table and return it as a DataFrame. Tables not in ``TABLE_SCHEMAS`` require ``schema``."""
        spark_schema = StructType.fromDDL(schema or TABLE_SCHEMAS[table])
        records = [
            (
                row
                if isinstance(row, dict)
                else dict(zip(spark_schema.names, row, strict=True))
            )
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)),
            self.file(table),
        )
        return self.spark.read.schema(spark_schema).parquet(self.file(table))

    def run(self, query: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        """Run a predefined query against this directory."""
        return query(self.spark, self.path)

    def assert_as_stated(
        self, query: Callable, result: DataFrame | None = None
    ) -> None:
        """Assert that the query's output, or ``result`` if given, matches the output of its reference SQL."""
        assert_same_rows(
            self.run(query) if result is None else result,
            run_sql(load_expected_sql(query), self.path),
        )
