"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from motefield.operators.skew import join_null_safe
from motefield.session import temporary_settings
from motefield.workspace import materialize

_BITS_PER_RANGE = 7
_SCRATCH_SETTINGS = {
    # A step's shuffle files are never read again once its output is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def to_utf8(text: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string").cast("binary"), F.lit(b""))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to shared storage so they survive executor loss, and clean up the upstream shuffle files."""
    with temporary_settings(rows.sparkSession, _SCRATCH_SETTINGS):
        return materialize(rows, label)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` with :func:`stored`, and also return aggregate metrics observed during the write."""
    observation = Observation()
    table = stored(
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        ),
        label,
    )
    return table, observation.get


def pack_columns(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_columns`` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def unpack_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Reverse :func:`pack_columns`, keeping ``extra_columns``, which replace any original columns of the same name."""
    replaced = {name.lower() for name in extra_columns}
    original_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in original_columns), *extra_columns
    )


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    flattened = pack_columns(rows, result=struct_column).select("row", "result.*")
    return unpack_columns(flattened, *flattened.columns[1:])


def array_literal(values: Sequence, data_type: str) -> Column:
    """Encode a small lookup table as a single literal, regardless of its number of entries."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def with_bucket_index(
    rows: DataFrame, output_column: str, value_column: str, bounds: Sequence[int]
) -> DataFrame:
    """Add ``output_column``: the number of ascending ``bounds`` that are <= ``value_column``, found by binary search."""
    bucketed = rows.withColumn(output_column, F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = array_literal(bounds[2**bit - 1 :: 2 ** (bit + 1)], "array<long>")
        in_upper_half = F.when(
            F.get(midpoints, output_column) <= F.col(value_column), 1
        ).otherwise(0)
        bucketed = bucketed.withColumn(
            output_column, 2 * F.col(output_column) + in_upper_half
        )
    return bucketed


def with_prefix_sum(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``: the exclusive prefix sum of ``amount``, partitioned by ``keys``.

    Requires a ``bin`` column that is non-decreasing in the sort order. Each bin is sorted independently, bin totals are
    accumulated within ranges of bins, and only range totals are accumulated per key, so keys can be arbitrarily skewed.
    """
    bin_keys = [*keys, "bin"]
    range_keys = [*keys, "range"]

    def sum_preceding(
        value: Column | str, partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    totals = stored(
        rows.groupBy(*bin_keys).agg(F.sum(amount).alias("total")), "bin-totals"
    )
    bins = totals.withColumn("range", F.shiftright("bin", _BITS_PER_RANGE))
    range_totals = bins.groupBy(*range_keys).agg(F.sum("total").alias("total"))
    range_offsets = range_totals.select(
        *range_keys, sum_preceding("total", keys, ["range"]).alias("above")
    )
    bin_offsets = join_null_safe(
        bins.withColumn("beside", sum_preceding("total", range_keys, ["bin"])),
        range_offsets,
        range_keys,
    )
    offsets = stored(
        bin_offsets.select(
            *bin_keys, (F.col("above") + F.col("beside")).alias("carried")
        ),
        "bin-offsets",
    )
    joined = join_null_safe(
        rows.withColumn("before", sum_preceding(amount, bin_keys, order_by)),
        offsets,
        bin_keys,
    )
    return joined.withColumn("before", F.col("before") + F.col("carried")).drop(
        "carried"
    )
