"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source gets a word budget and is repeated for as many full epochs as that budget allows. To fill the remainder,
each document gets an exponentially distributed sampling key divided by its quality, and documents are selected in key
order while they fit. Finally, the unselected document that best reduces the remaining shortfall is added.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.llm.arrays import each_value
from motefield.llm.frames import (
    pack_columns,
    stored,
    unpack_columns,
    to_utf8,
    with_prefix_sum,
)
from motefield.operators.ordered import (
    WindowFunction,
    OrderedGroups,
    group_max,
    group_sum,
    row_number,
    running_sum,
)
from motefield.operators.skew import HotKeys, find_hot_keys, join_null_safe, salted_join
from motefield.shipping import runs_on_executors

# A transform that adds ``weight`` to a DataFrame with one row per ``source`` and its ``source_size``.
Weights = Callable[[DataFrame], DataFrame]

_NOT_PROSE = bytes(
    byte for byte in range(0x80) if not chr(byte).isalpha() and not chr(byte).isspace()
)
_LEAST_QUALITY, _MOST_QUALITY = 1e-6, 1e6
# Bins per unit of log(key). At this resolution the largest bin holds under 0.01% of its source.
_BINS_PER_UNIT = 4096


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, with each source capped at ``max_epochs`` epochs."""

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "share must not be negative, and max_epochs must be at least 1"
            )


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = _with_global_windows(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            rank=row_number(),
        )
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.get(F.lit([float(weight) for weight in weights]), index).alias("weight"),
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    quality: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's word count (``size``), its source's ``source_size`` and ``target``, and its ``copies`` in the mix.

    Documents are never split, so a source misses its target by at most half the first document that does not fit.
    ``quality`` defaults to a score of lexical diversity and letter content; documents with null, NaN or non-positive
    quality are sampled last. A null source forms its own group, and null text has no words. Rows with the same id, text
    and quality are selected or skipped together. Sampling keys are hash-based, so results are deterministic regardless
    of input partitioning.
    """
    return unpack_columns(
        _build_mix_plan(docs, config, quality, id_column, text_column, source_column),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    quality: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the mixed corpus with the input columns, repeating each row ``copies`` times (see :func:`plan_mix`)."""
    plan = _build_mix_plan(docs, config, quality, id_column, text_column, source_column)
    return unpack_columns(
        plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _build_mix_plan(
    docs: DataFrame,
    config: MixConfig,
    quality: Column | None,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    custom_quality = (
        F.lit(None)
        if quality is None
        else F.coalesce(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(0.0))
    )
    scored = pack_columns(
        docs,
        source=F.col(source_column),
        draw=F.xxhash64(F.lit(config.seed), id_column, text_column),
        given=custom_quality.cast("double"),
        measures=_text_metrics(text_column),
    )
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52
    weight = F.least(
        F.greatest(F.coalesce("given", "measures.quality"), F.lit(_LEAST_QUALITY)),
        F.lit(_MOST_QUALITY),
    )
    keyed = scored.select(
        "row", "source", "measures.size", (-F.log(uniform) / weight).alias("key")
    )

    key_sizes = stored(
        keyed.groupBy("source", "key").agg(F.sum("size").alias("size")), "mix-keys"
    )
    hot_keys = find_hot_keys(scored, ["source"])
    budgets = _with_selection_cutoff(
        _compute_budgets(key_sizes, config), key_sizes, hot_keys
    )
    is_selected = (F.col("key") <= F.zeroifnull("last_key")) | F.col("key").eqNullSafe(
        F.col("closing_key")
    )
    return salted_join(keyed, budgets, hot_keys, "left", "key").withColumn(
        "copies", F.col("epochs") + is_selected.cast("int")
    )


def _text_metrics(text_column: str) -> Column:
    @F.arrow_udf("size long, quality double")
    def compute_metrics(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"size": pa.int64(), "quality": pa.float64()})
        return pa.array(
            [_size_and_quality(data) for data in each_value(texts)], result_type
        )

    return compute_metrics(to_utf8(text_column))


@runs_on_executors
def _size_and_quality(data: bytes) -> tuple[int, float]:
    """Return the word count and quality: the type-token ratio (log-scaled to reduce length bias) times the prose fraction."""
    words = data.split()
    if not words:
        return 0, 0.0
    lexical_diversity = math.log1p(len(set(words))) / math.log1p(len(words))
    return len(words), lexical_diversity * len(data.translate(None, _NOT_PROSE)) / len(
        data
    )


def _with_global_windows(
    sources: DataFrame, order_by: Sequence[str], **window_functions: WindowFunction
) -> DataFrame:
    single_group = sources.withColumn("all", F.lit(0))
    return (
        OrderedGroups(single_group, ["all"], order_by)
        .annotate(single_group, **window_functions)
        .drop("all")
    )


def _compute_budgets(key_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` word count, split into full ``epochs`` and a ``remainder``.

    Uses water-filling: sources reach their caps in order of cap / weight. Each possible prefix of capped sources gives
    a candidate level (words per unit of weight) for the others, and the true level is the maximum of these candidates.
    """
    sources = stored(
        key_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = config.max_epochs * F.col("source_size")
    weighted = stored(
        config.weights(sources).withColumn("headroom", F.try_divide(cap, weight)),
        "source-weights",
    )
    order_by = ["headroom", "source"]
    with_totals = _with_global_windows(
        weighted,
        order_by,
        corpus=group_sum(size),
        capped=running_sum(F.when(weight > 0, cap)),
        sharing=running_sum(weight, backwards=True),
    )
    candidate_level = F.when(
        weight > 0,
        (config.share * F.col("corpus") - F.col("capped") + cap) / F.col("sharing"),
    )
    with_level = _with_global_windows(
        with_totals, order_by, level=group_max(candidate_level)
    )
    budgets = (
        with_level.withColumn(
            "target",
            F.least(
                cap.cast("double"), F.coalesce(F.col("level") * weight, F.lit(0.0))
            ),
        )
        .withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0)).cast("int"),
        )
        .select(
            "source",
            size,
            "target",
            "epochs",
            (F.col("target") - F.col("epochs") * size).alias("remainder"),
        )
    )
    return stored(budgets, "source-budgets")


def _with_selection_cutoff(
    budgets: DataFrame, key_sizes: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``last_key``, the cutoff for documents that fit the remainder, and ``closing_key``, which best fills the shortfall."""
    key, size = F.col("key"), F.col("size")
    prefix_sums = with_prefix_sum(
        key_sizes.withColumn("bin", F.floor(F.log(key) * _BINS_PER_UNIT)),
        ["source"],
        ["key"],
        size,
    )
    cutoffs = (
        salted_join(prefix_sums, budgets, hot_keys, "inner", "key")
        .filter(
            (F.col("before") + size <= F.col("remainder")) & (F.col("remainder") > 0)
        )
        .groupBy("source")
        .agg(F.max(key).alias("last_key"), F.sum(size).alias("taken"))
    )
    shortfall = F.col("remainder") - F.zeroifnull("taken")
    with_cutoffs = stored(
        join_null_safe(budgets, cutoffs, ["source"], "left"), "mix-budgets"
    )
    best_fit_keys = (
        salted_join(key_sizes, with_cutoffs, hot_keys, "inner", "key")
        .filter(
            (key > F.zeroifnull("last_key")) & (F.abs(size - shortfall) < shortfall)
        )
        .groupBy("source")
        .agg(F.min(F.struct(F.abs(size - shortfall), key))["key"].alias("closing_key"))
    )
    return stored(
        join_null_safe(with_cutoffs, best_fit_keys, ["source"], "left"), "mix-budgets"
    )
