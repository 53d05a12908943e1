"""Toxicity scoring with a convolutional classifier, and document filtering with per-language thresholds."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motefield.llm.arrays import each_value
from motefield.llm.convnet import ConvNet, NetShape
from motefield.llm.frames import pack_columns, stored, unpack_columns, to_utf8
from motefield.shipping import runs_on_executors

_CALIBRATION_FOLDS = 5
_THRESHOLD_STEPS = 100
_MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the classifier and calibrating its thresholds.

    The training sample is capped at ``max_rows`` labelled documents and ``max_bytes`` of text, with each class limited
    to half of each cap. A language gets its own threshold if it has at least ``least_examples`` calibration documents
    per class, and falls back to ``threshold`` otherwise.
    """

    shape: NetShape = NetShape()
    max_rows: int = 12_000
    max_bytes: int = 24 << 20
    threshold: float = 0.3
    least_examples: int = 10


@runs_on_executors
@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier and its per-language rejection thresholds."""

    network: ConvNet
    default_threshold: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | Column) -> Column:
        """Return a toxicity score from 0 to 1 that depends only on the full text. Null is scored as empty text."""
        network = self.network

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(map(network.probability, network.shape.encode(each_value(texts)))),
                pa.float64(),
            )

        return predict_toxicity(to_utf8(text))

    def threshold(self, language: Column) -> Column:
        """Return the language's threshold, or the default if the language is null or was not calibrated."""
        threshold_map = F.from_json(
            F.lit(json.dumps(self.thresholds)), "map<string, double>"
        )
        return F.coalesce(
            F.try_element_at(threshold_map, language.cast("string")),
            F.lit(self.default_threshold),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> ToxicityModel:
    """Train a model on documents with a ``toxic`` label of 0 or 1, using the maximum if an id has several labels.

    Thresholds are calibrated on a held-out fifth of all labelled documents, scored by a network trained without them.
    The final network may also train on that fold. With no labels, it gives every text a low score.
    """
    texts = docs.select(
        F.col(id_column).alias("id"),
        to_utf8(text_column).alias("data"),
        F.col(language_column).alias("lang"),
    )
    label = F.col("toxic").cast("int")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.max(label).alias("toxic"))
    )
    doc_sizes = texts.groupBy("id").agg(F.max(F.length("data")).alias("bytes"))
    labelled = stored(doc_sizes.join(doc_labels, "id"), "labelled")
    is_held_out = (
        F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(_CALIBRATION_FOLDS)) == 0
    )

    examples = (
        _sample_training_docs(texts, labelled, config)
        .withColumn("calibrating", is_held_out)
        .toArrow()
        .sort_by("id")
    )

    def train_network(train_set: pa.Table) -> ConvNet:
        return ConvNet(config.shape).fit(
            train_set["data"].to_pylist(), train_set["toxic"].to_numpy()
        )

    calibration_network = train_network(
        examples.filter(~examples["calibrating"].to_numpy())
    )
    score = ToxicityModel(calibration_network, config.threshold).score("data")
    scored = (
        texts.filter(is_held_out)
        .select("id", "lang", score.alias("score"))
        .join(labelled.filter(is_held_out), "id")
    )
    return ToxicityModel(
        train_network(examples), config.threshold, calibrate_thresholds(scored, config)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Add the toxicity ``score``, the language's ``threshold`` and a ``rejected`` flag to each row."""
    scored = pack_columns(
        docs,
        score=model.score(text_column),
        threshold=model.threshold(F.col(language_column)),
    )
    flagged = scored.withColumn("rejected", F.col("score") >= F.col("threshold"))
    return unpack_columns(flagged, "score", "threshold", "rejected")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Drop the documents that :func:`score_toxicity` would reject, preserving the input schema."""
    return docs.filter(
        model.score(text_column) < model.threshold(F.col(language_column))
    )


def calibrate_thresholds(scored: DataFrame, config: TrainingConfig) -> dict[str, float]:
    """Choose each language's threshold, in steps of 0.01, from rows of ``lang``, ``score`` and ``toxic``.

    The default threshold sets the relative cost of false positives and false negatives. Each language gets the
    threshold that minimises the weighted cost, with ties broken by distance to the default.
    """
    language_window = Window.partitionBy("lang")
    is_toxic = F.col("toxic") == 1
    histogram = (
        scored.filter(F.col("lang").isNotNull())
        .groupBy(
            F.col("lang").cast("string").alias("lang"),
            F.floor(F.col("score") * _THRESHOLD_STEPS).alias("bin"),
        )
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"))
        .withColumn(
            "examples",
            F.least(
                F.sum("toxic").over(language_window),
                F.sum("clean").over(language_window),
            ),
        )
        .filter(F.col("examples") >= config.least_examples)
    )
    fn_cost = (1 - config.threshold) * F.col("missed")
    fp_cost = config.threshold * F.col("alarmed")
    below_threshold = F.col("bin") < F.col("step")
    threshold = (F.col("step") / _THRESHOLD_STEPS).alias("threshold")
    best_thresholds = (
        histogram.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(
            F.sum(F.when(below_threshold, F.col("toxic")).otherwise(0)).alias("missed"),
            F.sum(F.when(below_threshold, 0).otherwise(F.col("clean"))).alias(
                "alarmed"
            ),
        )
        .groupBy("lang")
        .agg(
            F.min(
                F.struct(
                    fn_cost + fp_cost, F.abs(threshold - config.threshold), threshold
                )
            )["threshold"]
        )
        .take(_MAX_LANGUAGES + 1)
    )
    if len(best_thresholds) > _MAX_LANGUAGES:
        raise ValueError(
            f"the language column has more than {_MAX_LANGUAGES} well-labelled values"
        )
    return dict(sorted(best_thresholds))


def _sample_training_docs(
    texts: DataFrame, labelled: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample training documents by id hash and return their ``id``, ``toxic`` and untruncated ``data``."""
    candidates = labelled.filter(F.col("bytes") <= config.max_bytes // 2).withColumn(
        "draw", F.xxhash64("id")
    )
    by_label = (candidates.filter(F.col("toxic") == label) for label in (0, 1))
    negatives, positives = (
        df.orderBy("draw").limit(config.max_rows // 2) for df in by_label
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
    sampled = (
        negatives.union(positives)
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= config.max_bytes // 2)
    )
    return (
        texts.join(F.broadcast(sampled), "id")
        .groupBy("id", "toxic")
        .agg(F.min("data").alias("data"))
    )
