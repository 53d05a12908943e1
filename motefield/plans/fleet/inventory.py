"""Instance inventory and state history, extracted from the nested poll responses of each server group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.functions.times import seconds_between
from motefield.operators.ordered import OrderedGroups, previous_non_null
from motefield.operators.runs import find_runs

PENDING = "pending"
RUNNING = "running"
SHUTTING_DOWN = "shutting-down"
TERMINATED = "terminated"

POLL_ORDER = ("polled_at", "poll_id")


def _is_complete(entry: Column) -> Column:
    return entry["instance_id"].isNotNull() & entry["state"]["name"].isNotNull()


def _superseded_positions() -> Column:
    """Return the positions of a poll's entries that are superseded by a later complete entry for the same instance.

    This is computed within each row to avoid a shuffle. Only the few polls with duplicate ids are sorted.
    """

    def index_complete_entries(
        reservation: Column, reservation_index: Column
    ) -> Column:
        def index_entry(entry: Column, instance_index: Column) -> Column:
            indexed_entry = F.struct(
                entry["instance_id"].alias("id"),
                F.array(reservation_index, instance_index).alias("place"),
            )
            return F.when(_is_complete(entry), indexed_entry)

        return F.transform(reservation["instances"], index_entry)

    def find_duplicate_positions(entries: Column) -> Column:
        return F.filter(
            entries, lambda entry, index: entry["id"] == F.get(entries, index + 1)["id"]
        )["place"]

    ids = F.flatten(F.array_compact("reservations.instances"))["instance_id"]
    sorted_entries = F.sort_array(
        F.flatten(F.array_compact(F.transform("reservations", index_complete_entries)))
    )
    # Pass the sorted array through a lambda so it is evaluated once rather than for every entry.
    return F.when(
        F.size(F.array_distinct(ids)) < F.size(ids),
        F.transform(F.array(sorted_entries), find_duplicate_positions)[0],
    )


def listed_instances(polls: DataFrame) -> DataFrame:
    """Explode polls into one row per entry. ``effective`` flags each instance's last complete entry in a poll."""
    poll_columns = ["poll_id", "polled_at", "group_name", "overruled"]
    entry = F.col("entry")
    is_superseded = F.array_contains("overruled", F.array("outer", "inner")).eqNullSafe(
        True
    )
    return (
        polls.withColumn("overruled", _superseded_positions())
        .select(
            *poll_columns,
            F.posexplode("reservations.instances").alias("outer", "instances"),
        )
        .select(
            *poll_columns, "outer", F.posexplode("instances").alias("inner", "entry")
        )
        .select(
            "poll_id",
            (F.col("outer") + 1).alias("reservation_no"),
            (F.col("inner") + 1).alias("instance_no"),
            "polled_at",
            "group_name",
            "entry.instance_id",
            entry["state"]["name"].alias("state"),
            (_is_complete(entry) & ~is_superseded).alias("effective"),
        )
    )


def extract_samples(polls: DataFrame) -> DataFrame:
    """Return the state of each instance in each poll that lists it."""
    return (
        listed_instances(polls)
        .filter("effective")
        .select("instance_id", "group_name", *POLL_ORDER, "state")
    )


def extract_samples_with_previous_state(polls: DataFrame) -> DataFrame:
    """Return :func:`extract_samples` with the previous state in ``state_before``, null for an instance's first sample."""
    by_instance = OrderedGroups(listed_instances(polls), ["instance_id"], POLL_ORDER)
    return by_instance.annotate_once(
        extract_samples(polls), state_before=previous_non_null(F.col("state"))
    )


def find_state_changes(polls: DataFrame) -> DataFrame:
    """Return every instance state change, with the observed duration of the previous state."""
    return (
        find_runs(
            extract_samples(polls),
            ["instance_id"],
            POLL_ORDER,
            ["state"],
            like=listed_instances(polls),
        )
        .filter(F.col("previous_run").isNotNull())
        .select(
            "instance_id",
            "poll_id",
            "group_name",
            "polled_at",
            F.col("previous_run.state").alias("from_state"),
            F.col("state").alias("to_state"),
            seconds_between("previous_run.polled_at", "polled_at").alias("held_s"),
        )
    )


def count_running_instances(polls: DataFrame) -> DataFrame:
    """Count the ``running`` instances in each poll. Polls without samples are treated as missing data and omitted."""
    running_count = F.count_if(F.col("state") == RUNNING)
    return (
        extract_samples(polls)
        .groupBy("group_name", *POLL_ORDER)
        .agg(running_count.alias("running"))
    )


def find_size_periods(polls: DataFrame) -> DataFrame:
    """Return the periods in which a group had a constant number of running instances."""
    return find_runs(
        count_running_instances(polls),
        ["group_name"],
        POLL_ORDER,
        ["running"],
        like=polls,
    ).select(
        "group_name",
        F.col("run_no").alias("period_no"),
        "running",
        F.col("polled_at").alias("start_time"),
        F.col("next_start").alias("end_time"),
        F.col("run_rows").alias("polls"),
    )
