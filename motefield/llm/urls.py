"""Rule-based URL filtering that falls back to the likelihood ratio of two character-level language models.

One model is trained on the URLs that the rules allow and the other on those they block. A URL's score is the difference
in per-character log-likelihood, which Platt scaling, fitted on held-out URLs, converts to a block probability.

No n-grams are pruned. Frequent ones are shipped with the tasks, and the rest are joined from a materialized table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motefield.llm.arrays import run_starts
from motefield.llm.frames import (
    pack_columns,
    stored,
    materialize_with_metrics,
    unpack_columns,
    to_utf8,
)
from motefield.llm.markov import (
    SYMBOL_MASK,
    MAX_ORDER,
    SYMBOL_BITS,
    MarkovModel,
    grams_by_length,
    suffix_masks,
)
from motefield.llm.url_rules import Rule, lower_ascii, with_longest_match
from motefield.operators.skew import skew_aware_join
from motefield.shipping import runs_on_executors

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5
_SCORE_DECIMALS = 3
_URLS_PER_BATCH = 4096
_NEWTON_STEPS = 100
_CLASSES = ("accepted", "rejected")


@dataclass(frozen=True)
class UrlModel:
    """Language models of accepted and rejected URLs, with calibration parameters for their log-likelihood ratio.

    If ``accepted`` and ``rejected`` hold only the frequent n-grams, ``shares`` lists every ``gram`` with its
    probability term in each model.
    """

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 0.0
    intercept: float = 0.0
    shares: DataFrame | None = None

    def with_log_ratio(self, df: DataFrame, url_column: str = "url") -> DataFrame:
        """Add ``log_ratio``: the rejected model's per-character log-likelihood minus the accepted model's.

        A null URL is treated as empty.
        """
        if self.shares is None:
            return df.withColumn("log_ratio", self.log_ratio(F.col(url_column)))
        keyed = pack_columns(df, url=_normalise_url(F.col(url_column)))
        ratios = _log_ratios_by_join(
            keyed.select("url").distinct(), self.accepted, self.rejected, self.shares
        )
        return unpack_columns(
            skew_aware_join(keyed, ratios, ["url"], salt_by="url"), "log_ratio"
        )

    def log_ratio(self, url: Column) -> Column:
        """Return the :meth:`with_log_ratio` score as an expression. Raises ``ValueError`` if the model needs a join."""
        if self.shares is not None:
            raise ValueError(
                "the rare grams of this model are in a table; use with_log_ratio"
            )
        accepted, rejected = self.accepted, self.rejected

        @F.arrow_udf("double")
        def compute_log_ratio(urls: pa.Array) -> pa.Array:
            chunks = (
                urls.slice(start, _URLS_PER_BATCH).to_pylist()
                for start in range(0, len(urls), _URLS_PER_BATCH)
            )
            ratios = [
                rejected.mean_log_likelihood(chunk)
                - accepted.mean_log_likelihood(chunk)
                for chunk in chunks
            ]
            return pa.array(np.concatenate([np.empty(0), *ratios]))

        return compute_log_ratio(_normalise_url(url))

    def block_chance(self, log_ratio: Column) -> Column:
        """Return the calibrated probability that a URL with this log ratio should be blocked."""
        return 1 / (1 + F.exp(-(self.slope * log_ratio + self.intercept)))


def fit_url_model(
    examples: DataFrame, order: int = 4, max_grams: int = 1_000_000
) -> UrlModel:
    """Train a model on all rows with a ``url`` and a non-null boolean ``rejected``.

    Every n-gram is counted and kept. The ``max_grams`` most frequent n-grams and contexts are held in memory and the
    rest are looked up by joins, so the limit affects performance but not the scores. Calibration uses a held-out fifth
    of the distinct URLs, scored by models trained without them.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    is_held_out = (
        F.pmod(F.xxhash64(_normalise_url(F.col("url"))), F.lit(_CALIBRATION_FOLDS)) == 0
    )
    labelled = examples.filter(F.col("rejected").isNotNull()).select(
        "url", "rejected", is_held_out.alias("held_out")
    )
    shares, metrics = materialize_with_metrics(
        _compute_ngram_shares(labelled, order), "url-grams", rows=F.count("*")
    )
    fits_in_memory = metrics["rows"] <= max_grams
    # Each n-gram sorts after its suffixes and their escapes, so any in-memory n-gram can be scored without a join.
    top_ngrams = (
        (
            shares
            if fits_in_memory
            else shares.orderBy(F.desc("all"), "gram").limit(max_grams)
        )
        .drop("all")
        .toArrow()
    )

    def build_model(*columns: str) -> UrlModel:
        models = (
            MarkovModel.from_shares(
                order, top_ngrams["gram"].to_numpy(), top_ngrams[name].to_numpy()
            )
            for name in columns
        )
        return UrlModel(
            *models,
            shares=(
                None
                if fits_in_memory
                else shares.select("gram", *columns).toDF("gram", *_CLASSES)
            ),
        )

    histogram = (
        build_model("accepted_trial", "rejected_trial")
        .with_log_ratio(labelled.filter("held_out"))
        .select("rejected", F.round("log_ratio", _SCORE_DECIMALS).alias("score"))
        .groupBy("score")
        .agg(
            F.count_if("rejected").alias("rejected"),
            F.count_if(~F.col("rejected")).alias("accepted"),
        )
        .toArrow()
        .sort_by("score")
    )
    slope, intercept = _platt_scaling(
        *(column.to_numpy() for column in histogram.columns)
    )
    return replace(build_model(*_CLASSES), slope=slope, intercept=intercept)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    model: UrlModel | None = None,
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule``, ``log_ratio``, ``block_chance`` and ``verdict``.

    A matching rule determines the verdict (see :func:`with_longest_match`). Unmatched URLs are blocked if their block
    probability exceeds ``threshold``. If no ``model`` is given, one is trained on the URLs that match a rule; if the
    rules block nothing, neither does that model. A null URL or one without ``://`` gets an empty host and path and is
    classified by the model.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    with_matches = with_longest_match(
        pack_columns(pages, url=url, host=lower_ascii(host), path=path), rules
    )
    if model is None:
        examples = with_matches.select(
            "url", (F.col("fit.verdict") == "block").alias("rejected")
        )
        model = fit_url_model(stored(examples, "ruled-urls"))
    model_verdict = F.when(F.col("block_chance") > threshold, "block").otherwise(
        "allow"
    )
    classified = (
        model.with_log_ratio(with_matches)
        .withColumn("block_chance", model.block_chance(F.col("log_ratio")))
        .withColumns(
            {
                "rule": F.col("fit.rule"),
                "verdict": F.coalesce("fit.verdict", model_verdict),
            }
        )
    )
    return unpack_columns(
        classified, "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )


def _normalise_url(url: Column) -> Column:
    """Lowercase the URL and strip its scheme to produce the model input."""
    return to_utf8(F.regexp_replace(lower_ascii(url), "^[a-z][a-z0-9+.-]*://", ""))


def _compute_ngram_shares(labelled: DataFrame, order: int) -> DataFrame:
    """Compute n-gram and escape probability terms for four models: each class, with and without the held-out URLs.

    ``all`` is the total count of the n-gram, or of the context for an escape.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (counts for batch in batches for counts in _count_ngrams(batch, order))

    is_rejected = F.col("rejected")
    is_train = ~F.col("held_out")
    subsets = {
        "accepted": ~is_rejected,
        "rejected": is_rejected,
        "accepted_trial": ~is_rejected & is_train,
        "rejected_trial": is_rejected & is_train,
    }
    # Window partitions stay small because a context has at most one row per symbol.
    context_window = Window.partitionBy(F.shiftright("gram", SYMBOL_BITS))
    distinct_symbols = {name: F.count(name).over(context_window) for name in subsets}
    denominators = {
        name: F.sum(name).over(context_window) + distinct_symbols[name]
        for name in subsets
    }
    ngram_entry = F.struct(
        "gram",
        "all",
        *(
            F.zeroifnull(F.col(name) / denominators[name]).alias(name)
            for name in subsets
        ),
    )
    escape_entry = F.struct(
        F.col("gram").bitwiseAND(~SYMBOL_MASK).alias("gram"),
        F.sum("all").over(context_window).alias("all"),
        *(
            F.coalesce(distinct_symbols[name] / denominators[name], F.lit(1.0)).alias(
                name
            )
            for name in subsets
        ),
    )
    is_first_in_context = F.col("gram") == F.min("gram").over(context_window)
    return (
        labelled.withColumn("url", _normalise_url(F.col("url")))
        .mapInArrow(
            count_partition, "gram long, count long, rejected boolean, held_out boolean"
        )
        .groupBy("gram")
        .agg(
            F.sum("count").alias("all"),
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in subsets.items()
            ),
        )
        .select(
            F.array(ngram_entry, F.when(is_first_in_context, escape_entry)).alias(
                "entries"
            )
        )
        .select(F.inline("entries"))
        .filter(F.col("gram").isNotNull())
    )


def _log_ratios_by_join(
    urls: DataFrame, accepted: MarkovModel, rejected: MarkovModel, shares: DataFrame
) -> DataFrame:
    """Compute ``log_ratio`` for each distinct normalised ``url``, scoring each rare n-gram once across all URLs."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _URLS_PER_BATCH):
                yield from _url_terms(
                    batch.slice(start, _URLS_PER_BATCH), accepted, rejected
                )

    urls_with_id = stored(
        urls.withColumn("id", F.monotonically_increasing_id()), "distinct-urls"
    )
    terms = stored(
        urls_with_id.mapInArrow(
            extract_terms, "id long, gram long, count long, ratio double"
        ),
        "url-terms",
    )
    rare_terms = terms.filter(F.col("gram").isNotNull()).drop("ratio")
    ratios = _ngram_log_ratios(
        rare_terms.select("gram").distinct(), accepted, rejected, shares
    )
    scored = skew_aware_join(rare_terms, ratios, ["gram"], salt_by="id").unionByName(
        terms.filter(F.col("gram").isNull())
    )
    # Sum as decimals so the result does not depend on row order.
    total = F.sum((F.col("count") * F.col("ratio")).cast("decimal(28, 15)")).cast(
        "double"
    )
    totals = scored.groupBy("id").agg(total.alias("total"))
    log_ratio = F.col("total") / (F.length("url") + 1)
    return stored(
        urls_with_id.join(totals, "id").select("url", log_ratio.alias("log_ratio")),
        "url-ratios",
    )


def _url_terms(
    url_batch: pa.RecordBatch, accepted: MarkovModel, rejected: MarkovModel
) -> Iterator[pa.RecordBatch]:
    """Yield, per URL, the summed ``ratio`` of its in-memory n-grams and the ``count`` of each remaining ``gram``."""
    urls = url_batch["url"].to_pylist()
    ids = url_batch["id"].to_numpy()
    url_indices = np.repeat(np.arange(len(ids)), [len(url) + 1 for url in urls])
    *_, ngrams = grams_by_length(urls, accepted.order)
    (lengths, accepted_probs), (_, rejected_probs) = accepted.longest_listed(
        ngrams
    ), rejected.longest_listed(ngrams)
    is_rare = lengths <= accepted.order
    sums = np.bincount(
        url_indices,
        np.where(is_rare, 0, np.log(rejected_probs) - np.log(accepted_probs)),
    )
    yield pa.record_batch(
        {
            "id": ids,
            "gram": pa.nulls(len(ids), "int64"),
            "count": np.ones_like(ids),
            "ratio": sums,
        }
    )

    rare_indices = np.flatnonzero(is_rare)[
        np.lexsort((ngrams[is_rare], url_indices[is_rare]))
    ]
    url_indices = url_indices[rare_indices]
    ngrams = ngrams[rare_indices]
    starts = np.flatnonzero(run_starts(url_indices) | run_starts(ngrams))
    counts = {
        "id": ids[url_indices[starts]],
        "gram": ngrams[starts],
        "count": np.diff(starts, append=len(ngrams)),
    }
    yield pa.record_batch({**counts, "ratio": pa.nulls(len(starts), "float64")})


def _ngram_log_ratios(
    ngrams: DataFrame, accepted: MarkovModel, rejected: MarkovModel, shares: DataFrame
) -> DataFrame:
    """Compute the log ``ratio`` of each ``gram``, starting from its in-memory suffixes and joining the rest."""

    def score_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_ngrams = batch["gram"].to_numpy()
            (lengths, accepted_probs), (_, rejected_probs) = accepted.longest_listed(
                batch_ngrams
            ), rejected.longest_listed(batch_ngrams)
            yield pa.record_batch(
                {
                    "gram": batch_ngrams,
                    "listed": lengths,
                    "accepted": accepted_probs,
                    "rejected": rejected_probs,
                }
            )

    partial_probs = stored(
        ngrams.mapInArrow(
            score_suffixes, "gram long, listed int, accepted double, rejected double"
        ),
        "rare-grams",
    )
    # Each suffix takes two steps: multiply the running probability by its escape probability, then add its own term.
    masks = [
        bits
        for mask in suffix_masks(accepted.order)
        for bits in (mask & ~SYMBOL_MASK, mask)
    ]
    step = F.explode(F.sequence(2 * F.col("listed"), F.lit(len(masks) - 1))).alias(
        "step"
    )
    join_key = F.col("gram").bitwiseAND(F.get(F.lit(masks), "step"))
    lookups = partial_probs.select("gram", step).withColumn("key", join_key)
    matched = skew_aware_join(
        lookups,
        shares.withColumnRenamed("gram", "key"),
        ["key"],
        "inner",
        salt_by="gram",
    )

    def interpolate_probability(column: str) -> Column:
        def get_step_value(step_index: int) -> Column:
            return F.max(F.when(F.col("step") == step_index, F.col(column)))

        prob = get_step_value(-1)
        for step_index in range(0, len(masks), 2):
            prob = F.coalesce(
                get_step_value(step_index), F.lit(1.0)
            ) * prob + F.zeroifnull(get_step_value(step_index + 1))
        return prob

    steps = partial_probs.select(
        "gram", F.lit(-1).alias("step"), *_CLASSES
    ).unionByName(matched.drop("key"))
    log_ratio = F.log(interpolate_probability("rejected")) - F.log(
        interpolate_probability("accepted")
    )
    return stored(steps.groupBy("gram").agg(log_ratio.alias("ratio")), "gram-ratios")


@runs_on_executors
def _count_ngrams(batch: pa.RecordBatch, order: int) -> Iterator[pa.RecordBatch]:
    labels, folds = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("rejected", "held_out")
    )
    for is_rejected, is_held_out in product((False, True), repeat=2):
        urls = (
            batch["url"]
            .filter((labels == is_rejected) & (folds == is_held_out))
            .to_pylist()
        )
        for occurrences in grams_by_length(urls, order):
            ngrams, counts = np.unique(occurrences, return_counts=True)
            flags = {
                "rejected": np.full(len(ngrams), is_rejected),
                "held_out": np.full(len(ngrams), is_held_out),
            }
            yield pa.record_batch({"gram": ngrams, "count": counts, **flags})


def _platt_scaling(
    scores: np.ndarray, num_rejected: np.ndarray, num_accepted: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to a score histogram using Platt's smoothed targets, and return its slope and intercept."""
    totals = num_rejected + num_accepted
    targets = num_rejected * (num_rejected.sum() + 1) / (
        num_rejected.sum() + 2
    ) + num_accepted / (num_accepted.sum() + 2)
    features, coefs, ridge = np.stack([scores, np.ones(len(scores))]), np.zeros(2), 1e-3

    def loss(candidate: np.ndarray) -> float:
        return (
            totals * np.logaddexp(0, candidate @ features)
            - targets * (candidate @ features)
        ).sum() + ridge * candidate @ candidate / 2

    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -coefs @ features))
        hessian = (
            features * totals * probs * (1 - probs)
        ) @ features.T + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features @ (totals * probs - targets) + ridge * coefs
        )
        coefs = min(
            (coefs - step * step_size for step_size in (1, 0.25, 0.05, 0)), key=loss
        )
    return float(coefs[0]), float(coefs[1])
