"""Data quality checks for the feed: dead letters, freshness and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motefield.functions.times import seconds_between
from motefield.operators.quantiles import quantile, ranked_histogram, weight_where
from motefield.operators.skew import skew_aware_join, sketch_merge_key
from motefield.plans.feed.readings import (
    as_text,
    lacks_name,
    lacks_number,
    get_latest_times_per_cycle,
    measure_rejection_reason,
    reading_rejection_reason,
    reading_time,
    select_timed_readings,
)
from motefield.sources.files import write_and_read_parquet

# The sketch's count error is less than 3.5 / _MAX_TRACKED_SENDERS of the total row count.
_MAX_TRACKED_SENDERS = 10_000
_SENDER_MARGIN = 0.9
_SENDER_KINDS = ("sensor", "location")


def split_dead_letters(
    readings: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write each reading to ``output_dir/table=clean`` or ``output_dir/table=quarantine`` and return both DataFrames.

    A single write creates both partitions, so each row lands in exactly one. Quarantined rows include the rejection
    ``reason`` and, if a specific measure caused it, that measure's ``measure_no``.
    """
    measures = F.col("sensordatavalues")
    reason = F.col("reason")
    invalid_flags = F.when(
        reason == "bad_name", F.transform(measures, lacks_name)
    ).when(reason == "bad_value", F.transform(measures, lacks_number))
    rejection_reason = F.coalesce(
        reading_rejection_reason(reading_time()), measure_rejection_reason(measures)
    )
    classified_df = readings.withColumn("reason", rejection_reason).withColumns(
        {
            "measure_no": F.array_position(invalid_flags, True).cast("int"),
            "table": F.when(reason.isNull(), "clean").otherwise("quarantine"),
        }
    )
    written_df = write_and_read_parquet(classified_df, output_dir, partition="table")
    clean_df = written_df.filter(F.col("table") == "clean").select(*readings.columns)
    return clean_df, written_df.filter(F.col("table") == "quarantine").drop("table")


def deduplicate_dead_letters(quarantine_df: DataFrame) -> DataFrame:
    """Deduplicate quarantined readings within each polling cycle and count their copies."""
    return quarantine_df.groupBy("id", "polled_at", "reason", "measure_no").agg(
        F.count("*").alias("copies")
    )


def compute_freshness(readings: DataFrame) -> DataFrame:
    """Count new readings per polling cycle, with their median age and how many are future-dated or out of order."""
    events_df = select_timed_readings(readings, "id")
    age = seconds_between("event_time", "polled_at")
    deduplicated_df = (
        events_df.groupBy(*events_df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "is_new",
            F.col("polled_at") == F.min("polled_at").over(Window.partitionBy("id")),
        )
    )
    joined_df = skew_aware_join(
        deduplicated_df,
        get_latest_times_per_cycle(events_df),
        ["sensor_id", "polled_at"],
        salt_by="id",
        like=events_df,
    )
    age_histogram_df = ranked_histogram(
        joined_df.withColumn("age", F.when(F.col("is_new"), age)),
        ["polled_at"],
        "age",
        F.sum("copies").alias("copies"),
        F.count_if("is_new").alias("new"),
        F.count_if(F.col("is_new") & (F.col("event_time") < F.col("last_ts"))).alias(
            "out_of_order"
        ),
        like=events_df.withColumn("age", age),
    )
    return age_histogram_df.groupBy("polled_at").agg(
        F.sum("copies").alias("row_count"),
        F.sum("weight").alias("readings"),
        F.sum("new").alias("new_readings"),
        weight_where(F.col("age") < 0).alias("future"),
        F.sum("out_of_order").alias("out_of_order"),
        quantile("age", 0.5).alias("median_age_s"),
    )


def find_heavy_hitters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find sensors and locations that send roughly ``min_share`` of all rows or more, using fixed-size top-k sketches.

    The threshold is 10% below ``min_share``. This margin exceeds the sketch's error, so there are no false negatives.
    """
    threshold = min_share * _SENDER_MARGIN
    max_candidates = int(1 / threshold) + 1
    max_items_tracked = max(_MAX_TRACKED_SENDERS, 50 * max_candidates)

    def build_sketch(kind: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", as_text(F.col(kind)), F.lit(max_items_tracked)
        ).alias(kind)

    def estimate_top_k(kind: str) -> Column:
        merged_sketch = F.call_function(
            "approx_top_k_combine", F.col(kind), F.lit(max_items_tracked)
        )
        top_k = F.call_function(
            "approx_top_k_estimate", merged_sketch, F.lit(max_candidates)
        )
        return F.struct(F.lit(kind).alias("kind"), top_k.alias("top"))

    return (
        readings.select(
            sketch_merge_key(),
            *(F.col(f"{kind}.id").alias(kind) for kind in _SENDER_KINDS),
        )
        .groupBy("lane")
        .agg(F.count("*").alias("rows"), *map(build_sketch, _SENDER_KINDS))
        .groupBy(F.lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.array(*map(estimate_top_k, _SENDER_KINDS)).alias("kinds"),
        )
        .select("total_rows", F.inline("kinds"))
        .select("kind", "total_rows", F.inline("top"))
        .filter(F.col("count") >= F.col("total_rows") * threshold)
        .select(
            "kind",
            F.col("item").alias("sender_id"),
            F.col("count").alias("row_estimate"),
            "total_rows",
        )
    )
