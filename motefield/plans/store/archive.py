"""Import an archive exported from a legacy store, as an insert-only merge or as an upsert of corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motefield.functions.aqi import STANDARD_SCALE, AqiScale
from motefield.functions.times import parse_precise_time, utc_day
from motefield.operators.sieve import KeyBloomFilter
from motefield.operators.skew import skew_aware_join
from motefield.plans.feed.records import is_aqi_measure, typed_measures
from motefield.plans.store.maintenance import with_index
from motefield.sources.files import write_and_read_parquet
from motefield.sources.schemas import DIMENSIONS, FEED_NAMES, MEASURE_GROUP, MEASURES
from motefield.sources.store import RECORD_KEY, RecordStore
from motefield.sources.tables import get_distinct_dates, build_partition_filter
from motefield.workspace import materialize, materialize_counted

INSERTED = "inserted"
UPDATED = "updated"

_CORRECTED_COLUMNS = (*MEASURES, "aqi", "p1_aqi", "p2_aqi", "range_label")


def _with_event_time(archive: DataFrame) -> DataFrame:
    parsed = archive.withColumn("event_time", parse_precise_time(F.col("time_text")))
    return parsed.withColumn("event_date", utc_day("event_time"))


def _measures_struct() -> Column:
    return F.struct(*MEASURES)


def deduplicate_by_record_key(df: DataFrame, order_by: Column) -> DataFrame:
    """Keep the first row per record key, sorted by ``order_by``. Each task deduplicates locally before the shuffle."""
    row_num = F.row_number().over(Window.partitionBy(*RECORD_KEY).orderBy(order_by))
    return (
        df.withColumn("version", row_num).filter(F.col("version") == 1).drop("version")
    )


def merge_first_writer_wins(
    archive: DataFrame, store: RecordStore, report_dir: str
) -> DataFrame:
    """Append the first archive row for each record key that is not yet stored, and reject the rest.

    Every row is written to ``report_dir``, partitioned by ``outcome``: ``inserted``, or one of the rejection reasons
    ``duplicate``, ``conflict`` and ``bad_time``. Duplicates and conflicts include the ``existing`` dimensions and
    measures and, if another archive row took precedence, its ID in ``holder_row_id``. Returns the report.
    """
    join_keys = list(RECORD_KEY)
    payload = F.struct(*DIMENSIONS, *MEASURES)
    archive_rows = _with_event_time(archive)
    valid_rows = archive_rows.filter(F.col("event_time").isNotNull())
    first_rows = deduplicate_by_record_key(valid_rows, F.asc("row_id")).select(
        *join_keys, F.col("row_id").alias("first_row_id"), payload.alias("claimed")
    )
    stored = (
        KeyBloomFilter(valid_rows, join_keys)
        .candidates(store.read_days_of(archive_rows))
        .select(*join_keys, payload.alias("held"))
    )
    first_writers = first_rows.join(stored, join_keys, "left").select(
        *join_keys,
        F.when(F.col("held").isNull(), F.col("first_row_id")).alias("holder_row_id"),
        F.coalesce("held", "claimed").alias("existing"),
    )

    is_first_writer = F.col("holder_row_id").eqNullSafe(F.col("row_id"))
    outcome = (
        F.when(F.col("event_time").isNull(), "bad_time")
        .when(is_first_writer, INSERTED)
        .when(payload == F.col("existing"), "duplicate")
        .otherwise("conflict")
    )
    classified = skew_aware_join(
        archive_rows, first_writers, join_keys, salt_by="row_id"
    ).withColumns(
        {
            "outcome": outcome,
            "holder_row_id": F.when(~is_first_writer, F.col("holder_row_id")),
            "existing": F.when(~is_first_writer, F.col("existing")),
        }
    )
    report = write_and_read_parquet(classified, report_dir, partition="outcome")
    accepted = report.filter(F.col("outcome") == INSERTED)
    store.append(
        accepted.select(
            *DIMENSIONS,
            "event_time",
            F.lit(MEASURE_GROUP).alias("measure_name"),
            *MEASURES,
        )
    )
    return report


def apply_corrections(
    archive: DataFrame, store: RecordStore, scale: AqiScale = STANDARD_SCALE
) -> int:
    """Upsert the latest archive row per record key, overwriting measures and preserving stored dimensions.

    Only date partitions with changes are rewritten, in a single commit. Each changed record has ``correction`` set to
    ``inserted`` or ``updated``, and its AQI and typed measures are recomputed. Returns the number of changes.

    Only records that pass a Bloom filter on the archive keys are joined. The rest of each partition is copied
    without a shuffle.
    """
    valid_rows = _with_event_time(archive).filter(F.col("event_time").isNotNull())
    corrections = materialize(
        deduplicate_by_record_key(valid_rows, F.desc("row_id")), "corrections"
    )
    bloom_filter = KeyBloomFilter(corrections, RECORD_KEY)
    candidates = materialize(
        bloom_filter.candidates(store.read_days_of(corrections)), "candidates"
    )
    changes, change_count = materialize_counted(
        _find_changed_records(corrections, candidates, scale), "changes"
    )
    if not change_count:
        return 0
    changed_dates = get_distinct_dates(changes)
    latest = F.col("newest")
    update_exprs = {name: latest[name] for name in _CORRECTED_COLUMNS}
    update_exprs |= {
        "measures": _corrected_measures(latest),
        "correction": F.lit(UPDATED),
    }
    updated = (
        candidates.filter(build_partition_filter(changed_dates))
        .join(
            changes.filter("is_stored").select(*RECORD_KEY, latest),
            list(RECORD_KEY),
            "left",
        )
        .withColumns(
            {
                name: F.when(latest.isNull(), F.col(name)).otherwise(value)
                for name, value in update_exprs.items()
            }
        )
        .drop("newest")
    )
    inserted = changes.filter(~F.col("is_stored")).select(
        *DIMENSIONS,
        F.lit(MEASURE_GROUP).alias("measure_name"),
        "event_time",
        "newest.*",
        F.lit(INSERTED).alias("correction"),
        "event_date",
    )
    unchanged = bloom_filter.others(store.read_days(changed_dates))
    store.replace(
        unchanged.unionByName(updated).unionByName(inserted, allowMissingColumns=True)
    )
    return change_count


def _find_changed_records(
    corrections: DataFrame, stored: DataFrame, scale: AqiScale
) -> DataFrame:
    """Return corrections that are missing from ``stored`` or have different measures, with new values in ``newest``."""
    # Force a sort-merge join: these rows are so much smaller in Parquet than in memory that Spark would
    # otherwise broadcast millions of them.
    stored_measures = stored.select(*RECORD_KEY, _measures_struct().alias("held")).hint(
        "merge"
    )
    return (
        with_index(corrections, scale)
        .join(stored_measures, list(RECORD_KEY), "left")
        .filter(~_measures_struct().eqNullSafe(F.col("held")))
        .withColumns(
            {
                "newest": F.struct(*_CORRECTED_COLUMNS),
                "is_stored": F.col("held").isNotNull(),
            }
        )
        .select(*DIMENSIONS, "event_time", "event_date", "newest", "is_stored")
        .distinct()
    )


def _corrected_measures(latest: Column) -> Column:
    """Replace the five known measures and the AQI in a record's ``measures`` array. A null array stays null."""
    raw_measures = (
        F.struct(
            F.lit(name).alias("value_type"),
            latest[column].cast("string").alias("value"),
        )
        for column, name in FEED_NAMES.items()
    )
    new_measures = typed_measures(
        F.filter(F.array(*raw_measures), lambda measure: measure["value"].isNotNull()),
        latest["aqi"],
    )
    other_measures = F.filter(
        "measures",
        lambda measure: ~measure["name"].isin(*FEED_NAMES.values())
        & ~is_aqi_measure(measure),
    )
    return F.concat(
        F.transform(
            new_measures,
            lambda measure: measure.withField("copies", F.lit(1).cast("long")),
        ),
        other_measures,
    )
