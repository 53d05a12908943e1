"""Read and write the sensor feed's landing files, and parse its JSON response bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.sources import schemas

HTTP_OK = 200

# Each landed poll is one JSON line containing its ID, timestamp, status and raw response body.
LANDING_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}

# The parser's default limits would reject large or deeply nested valid JSON as malformed.
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_PARSER_OPTIONS,
}


def land_polls(polls: DataFrame, landing_dir: str) -> None:
    """Append polls to a landing directory. JSON Lines files are splittable, so large files are read in parallel."""
    polls.write.mode("append").options(**LANDING_OPTIONS).json(landing_dir)


def read_polls(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read polls from a landing directory or specific files. The raw text of an invalid line is kept in ``damaged``."""
    return _parse_landing_lines(spark.read.text(path, recursiveFileLookup=True))


def stream_polls(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read polls like :func:`read_polls`, as a stream that also picks up new files.

    Each micro-batch includes all available files, because any file may contain a page from any poll cycle.
    """
    return _parse_landing_lines(
        spark.readStream.text(landing_dir, recursiveFileLookup=True)
    )


def _parse_landing_lines(lines: DataFrame) -> DataFrame:
    options = {
        **LANDING_OPTIONS,
        **STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": "complaint",
    }
    poll = F.from_json("value", f"{schemas.FEED_POLLS}, complaint STRING", options)
    is_valid = (
        F.col("complaint").isNull()
        & F.col("poll_id").isNotNull()
        & F.col("polled_at").isNotNull()
    )
    # The inline generator ensures each line is parsed only once, regardless of how many fields are referenced.
    parsed_df = lines.filter(F.col("value") != "").select(
        "value", F.inline(F.array(poll))
    )
    return parsed_df.withColumn("damaged", F.when(~is_valid, F.col("value"))).drop(
        "value", "complaint"
    )


def list_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``written_at`` and ``bytes`` of all files at or under a path without opening them."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files_df.select(
        "path",
        F.col("modificationTime").alias("written_at"),
        F.col("length").alias("bytes"),
    )


def read_snapshots(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each downloaded response file as a successful poll, using its modification time as the poll time."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("poll_id"),
        F.col("_metadata.file_modification_time").alias("polled_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("value").alias("body"),
    )


def array_elements(body: Column) -> Column:
    """Return each element as a JSON string if the body is exactly one well-formed array, otherwise null.

    Spark stops parsing after the first JSON value. To detect trailing content, the body is wrapped in an outer
    array and followed by a sentinel, a hash of the body, which must be parsed as the second element.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit("["), body, F.lit(',["'), sentinel, F.lit('"]]'))
    parsed = F.array(F.from_json(wrapped, "array<array<string>>", STRICT_JSON_OPTIONS))
    validated = F.filter(parsed, lambda outer: F.get(outer, 1) == F.array(sentinel))
    return F.get(F.get(validated, 0), 0)


def with_readings(polls: DataFrame) -> DataFrame:
    """Add a parsed ``readings`` column, null unless the poll succeeded and its body is exactly one well-formed array.

    Unknown keys are ignored and fields of the wrong type become null. Nearly all bodies are parsed in a single pass,
    wrapped between two sentinels (see :func:`array_elements`). On any parse error, the body is reparsed element by
    element to distinguish a malformed body from a single invalid reading among valid ones.
    """
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    sentinel = F.xxhash64("body")
    sentinel_json = F.concat(F.lit('[{"id":'), sentinel.cast("string"), F.lit("}]"))
    wrapped = F.concat(
        F.lit('{"lists":['),
        sentinel_json,
        F.lit(","),
        body,
        F.lit(","),
        sentinel_json,
        F.lit("]}"),
    )
    schema = f"lists ARRAY<ARRAY<STRUCT<{schemas.READING_SCHEMA}>>>, complaint STRING"
    parsed = F.from_json(
        wrapped,
        schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "complaint"},
    )

    prefix, readings, suffix = (F.get("parsed.lists", index) for index in range(3))
    is_valid = (
        F.col("parsed.complaint").isNull()
        & (F.get(prefix, 0)["id"] == sentinel)
        & (F.get(suffix, 0)["id"] == sentinel)
    )
    fallback_readings = F.transform(
        array_elements(body),
        lambda element: F.from_json(
            element, schemas.READING_SCHEMA, STRICT_JSON_OPTIONS
        ),
    )
    return polls.withColumn("parsed", parsed).select(
        *polls.columns,
        F.when(is_valid, readings).otherwise(fallback_readings).alias("readings"),
    )
