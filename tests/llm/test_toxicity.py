"""Tests for the toxicity classifier's gradients, held-out accuracy and per-language thresholds."""

import numpy as np
import pytest

from motefield.llm.convnet import ConvNet, NetShape
from motefield.llm.toxicity import (
    TrainingConfig,
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.comparison import collect_rows, collect_values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

# Made-up words that stand in for insults.
INSULTS = ("zorblat", "quuxface", "wretzel")
SCHEMA = "doc_id long, text string, lang string"
SMALL_NET_SHAPE = NetShape(bucket_bits=18, steps=150)


def make_document_text(doc_id):
    toxic_phrase = (
        f"{INSULTS[doc_id % 3]} {generate_text(-doc_id, 3)} {INSULTS[doc_id % 2].upper()}!"
        if doc_id % 5 == 0
        else ""
    )
    return f"{generate_text(doc_id, 20 + doc_id % 50, 'abcd')} {toxic_phrase} {generate_text(doc_id + 9000, 15, 'abcd')}"


def make_corpus(spark, doc_ids):
    return table(
        spark,
        [
            (doc_id, make_document_text(doc_id), ("en", "fr")[doc_id % 2])
            for doc_id in doc_ids
        ],
        SCHEMA,
    )


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1500)] + [
        (1, None),
        (5, 0),
        (None, 1),
        (-4, 1),
    ]
    return fit_toxicity(
        make_corpus(spark, range(1500)),
        labels(spark, label_rows),
        TrainingConfig(SMALL_NET_SHAPE, max_rows=600),
    )


def test_gradients_match_finite_differences():
    config = NetShape(bucket_bits=12, steps=3)
    examples = [make_document_text(doc_id).encode() for doc_id in range(40)]
    encoded_texts = list(config.encode(examples))
    targets = (np.arange(40) % 5 == 0).astype(int)
    network = ConvNet(config).fit(examples, targets)
    network.embeddings[1:] += np.random.default_rng(0).normal(
        0, 0.3, network.embeddings[1:].shape
    )
    param_names = ("embeddings", "filters", "filter_bias", "output", "output_bias")
    vars(network).update(
        {name: getattr(network, name).astype(float) for name in param_names}
    )

    def compute_loss():
        probabilities = np.array(
            [network.probability(tokens) for tokens in encoded_texts]
        )
        return -np.log(np.where(targets, probabilities, 1 - probabilities)).mean()

    embedding_rows, gradients = network.gradients(
        [network.row_of_bucket[tokens] for tokens in encoded_texts], targets
    )
    for name, index, gradient in zip(
        param_names, (embedding_rows, ..., ..., ..., ...), gradients
    ):
        loss_before = compute_loss()
        getattr(network, name)[index] += 1e-7 * gradient
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            np.sum(gradient**2), rel=1e-2
        )


def test_learns_rare_insult_in_large_vocabulary():
    # Each synthetic benign word has a higher document frequency than the insult.
    benign_texts = [generate_text(seed, 1000) for seed in range(40)]
    examples = [
        text.encode() for text in benign_texts * 6 + [f"{INSULTS[0]} {INSULTS[0]}"] * 5
    ]
    config = NetShape(steps=50)
    network = ConvNet(config).fit(examples, np.repeat([0, 1], [240, 5]))
    toxic_tokens, benign_tokens = config.encode(
        [
            f"{word} {generate_text(99, 10)} {word}".encode()
            for word in (INSULTS[0], "tulips")
        ]
    )
    assert (
        network.probability(toxic_tokens)
        > TrainingConfig().threshold
        > network.probability(benign_tokens)
    )
    assert len(network.embeddings) > 2**16
    assert all(
        network.row_of_bucket[tokens].all() for tokens in config.encode(examples)
    )


def test_classifies_held_out_documents_correctly(spark, model):
    docs_df = make_corpus(spark, range(2000, 2300))
    assert collect_values(drop_toxic(docs_df, model), "doc_id") == [
        doc_id for doc_id in range(2000, 2300) if doc_id % 5
    ]
    assert set(model.thresholds) == {"en", "fr"}


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(1, 40_000, "abcd")
    rows = [(0, None, None), (1, "", "en"), (2, "?!", "xx"), (3, long_text, "fr")]
    rows.append((4, f"{long_text} {make_document_text(5)}", None))
    scored_df = score_toxicity(
        with_conflicting_columns(table(spark, [*rows, rows[4]], SCHEMA), "score"), model
    )
    actual = collect_rows(scored_df, "doc_id", "rejected", "score")
    assert [rejected for _, rejected, _ in actual] == [False] * 4 + [True] * 2
    assert (
        0 < actual[0][2] == actual[1][2] == actual[2][2]
        and actual[4][2] == actual[5][2] <= 1
    )
    assert_conflicting_columns_preserved(scored_df)


def test_calibration_picks_lowest_cost_threshold_nearest_default_per_language(spark):
    scores_by_lang = {
        "easy": (0.05, 0.9),
        "shifted": (0.555, 0.8),
        "faint": (0.01, 0.125),
        None: (0.6, 0.9),
    }
    rows = [
        (lang, score, toxic)
        for lang, scores in scores_by_lang.items()
        for toxic, score in enumerate(scores)
    ] * 10
    scored_df = table(
        spark,
        [*rows, ("rare", 0.7, 0), ("rare", 0.9, 1)],
        "lang string, score double, toxic int",
    )
    assert calibrate_thresholds(scored_df, TrainingConfig()) == {
        "easy": 0.3,
        "faint": 0.12,
        "shifted": 0.56,
    }


def test_model_fitted_without_labels_rejects_nothing(spark):
    untrained_model = fit_toxicity(
        make_corpus(spark, []), labels(spark, []), TrainingConfig(SMALL_NET_SHAPE)
    )
    assert drop_toxic(make_corpus(spark, range(10)), untrained_model).count() == 10
    assert score_toxicity(make_corpus(spark, []), untrained_model).count() == 0
