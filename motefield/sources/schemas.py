"""Explicit schemas. Schema inference is never used, so a feed change cannot silently change a column's type."""

from __future__ import annotations

# The string columns that identify a stored record, and the placeholder for their missing values.
DIMENSIONS = (
    "sensor_id",
    "location_id",
    "country",
    "latitude",
    "longitude",
    "altitude",
    "sensor_pin",
    "sensor_type_id",
    "sensor_type_manufacturer",
    "sensor_type_name",
)
UNKNOWN = "None"
# The factory-default sensor ID.
DEFAULT_SENSOR = "1"
MEASURE_GROUP = "air_quality"

# Maps the store's measure columns to their names in the feed.
FEED_NAMES = {
    "p1": "P1",
    "p2": "P2",
    "temperature": "temperature",
    "humidity": "humidity",
    "pressure": "pressure",
}
MEASURES = tuple(FEED_NAMES)

DIMENSION_COLUMNS = ", ".join(f"{name} STRING" for name in DIMENSIONS)
MEASURE_COLUMNS = ", ".join(f"{name} DOUBLE" for name in MEASURES)

MEASURE_LIST_TYPE = "ARRAY<STRUCT<value_type: STRING, value: STRING>>"
READING_SCHEMA = f"""
    id BIGINT,
    timestamp STRING,
    location STRUCT<id: BIGINT, country: STRING, latitude: STRING, longitude: STRING, altitude: STRING>,
    sensor STRUCT<id: BIGINT, pin: STRING, sensor_type: STRUCT<id: BIGINT, manufacturer: STRING, name: STRING>>,
    sensordatavalues {MEASURE_LIST_TYPE}
"""

FEED_POLLS = "poll_id BIGINT, polled_at TIMESTAMP, http_status INT, body STRING"
FEED_READINGS_SCHEMA = f"{READING_SCHEMA}, polled_at TIMESTAMP"
STORED_RECORDS_SCHEMA = (
    f"{DIMENSION_COLUMNS}, measure_name STRING, event_time TIMESTAMP, {MEASURE_COLUMNS}"
)
ARCHIVE_RECORDS_SCHEMA = (
    f"row_id BIGINT, {DIMENSION_COLUMNS}, time_text STRING, {MEASURE_COLUMNS}"
)
AQI_BANDS_SCHEMA = (
    "band_id BIGINT, value_type STRING, pollutant STRING, aqi INT, lo INT, hi INT"
)
PANEL_REQUESTS_SCHEMA = "request_id BIGINT, measure STRING, location_id STRING, time_from TIMESTAMP, time_to TIMESTAMP"

FLEET_POLLS_SCHEMA = """
    poll_id BIGINT,
    polled_at TIMESTAMP,
    group_name STRING,
    reservations ARRAY<STRUCT<instances: ARRAY<STRUCT<instance_id: STRING, state: STRUCT<name: STRING>>>>>
"""
FLEET_METRICS_SCHEMA = "instance_id STRING, group_name STRING, metric_name STRING, ts TIMESTAMP, value DOUBLE, received_at TIMESTAMP"
METRICS_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"

LOAD_PHASES_SCHEMA = "phase_id BIGINT, run_id BIGINT, phase_name STRING, started_at TIMESTAMP, duration_s INT, arrival_rate DOUBLE"
LOAD_REQUESTS_SCHEMA = """
    request_id BIGINT, run_id BIGINT, group_name STRING, user_id BIGINT,
    endpoint STRING, ts TIMESTAMP, latency_ms DOUBLE, status_code INT
"""
