"""Tests for language identification on held-out texts in synthetic languages."""

import numpy as np
import pytest

from motefield.llm.language import FilterShape, fit_language_filters, identify_languages
from tests.comparison import collect_rows, collect_values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

# Use ten synthetic languages so the bitmasks need a second byte. Adjacent alphabets share most of their letters.
ALPHABETS = {f"l{i}": "abcdefghijklmnopqrstuvwxyz"[2 * i : 2 * i + 7] for i in range(9)}
ALPHABETS["greek"] = "αβγδεζη"
SCHEMA = "text string, lang string"


def make_examples(spark):
    rows = [
        (generate_text(seed, 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(8)
    ]
    return table(
        spark,
        [*rows, (None, "l0"), ("", "l1"), ("123", "digits"), ("zzz zzz", None)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def filters(spark):
    return fit_language_filters(make_examples(spark))


def test_identifies_language_of_held_out_texts(spark, filters):
    rows = [
        (generate_text(seed, 12, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(50, 60)
    ]
    predictions = collect_rows(
        identify_languages(table(spark, rows, SCHEMA), filters),
        "lang",
        "lang_pred",
        "score",
    )
    assert set(filters.languages) == set(ALPHABETS)
    assert all(
        lang == predicted and 0.8 < score <= 1 for lang, predicted, score in predictions
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, filters
):
    mostly_greek = f"{generate_text(1, 15_000, ALPHABETS['l0'])} {generate_text(2, 30_000, ALPHABETS['greek'])}"
    docs_df = with_conflicting_columns(
        make_documents(spark, [None, "", "12 + 3 ́", "中", mostly_greek]), "score"
    )
    result_df = identify_languages(docs_df, filters)
    predictions = collect_rows(result_df, "doc_id", "lang_pred", "score")
    assert predictions[:4] == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, predictions[3][1], 0),
    ]
    assert predictions[3][1] in ALPHABETS and predictions[4][1:] == (
        "greek",
        pytest.approx(2 / 3, abs=0.05),
    )
    assert_conflicting_columns_preserved(result_df)


def test_filters_grow_to_retain_rare_ngrams(spark):
    # A synthetic language with a large alphabet, so nearly all of its n-grams occur only once.
    large_alphabet_text = generate_text(
        1, 50_000, "".join(map(chr, range(0x4E00, 0x5E00)))
    )
    rows = [
        (large_alphabet_text, "large"),
        (generate_text(2, 60_000, ALPHABETS["l0"]), "l0"),
    ]
    fitted_filters = fit_language_filters(table(spark, rows, SCHEMA))
    predictions = collect_rows(
        identify_languages(
            make_documents(spark, large_alphabet_text.split()[:50]), fitted_filters
        ),
        "lang_pred",
        "score",
    )
    assert predictions == [("large", pytest.approx(1))] * 50
    assert (
        fitted_filters.shape.slot_bits > 20
        and fitted_filters.false_positive_rates.max() < 0.005
    )


def test_coverage_corrects_for_false_positives_in_undersized_filters(spark):
    undersized_filters = fit_language_filters(
        make_examples(spark), FilterShape(orders=(4,), slot_bits=12)
    )
    assert undersized_filters.false_positive_rates.min() > 0.3
    assert (
        np.abs(
            undersized_filters.coverage(
                [generate_text(3, 20_000, "абвгдежзиклмнопрст").encode()], 1
            )
        ).max()
        < 0.05
    )


def test_handles_empty_training_set_or_corpus(spark, filters):
    untrained_filters = fit_language_filters(table(spark, [], SCHEMA))
    assert collect_values(
        identify_languages(make_documents(spark, ["some text"]), untrained_filters),
        "lang_pred",
    ) == ["und"]
    assert identify_languages(make_documents(spark, []), filters).count() == 0
