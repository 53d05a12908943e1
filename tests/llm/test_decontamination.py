"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motefield.llm.automaton import SuffixAutomaton
from motefield.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_contamination,
)
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


@settings(max_examples=400, deadline=None)
@given(st.lists(WORDS, max_size=5), WORDS, st.integers(1, 6))
def test_suffix_automaton_matches_brute_force(items, words, window):
    expected_positions, expected_items = set(), set()
    for item_id, item in enumerate(items):
        length = min(window, len(item))
        ngrams = [
            item[offset : offset + length]
            for offset in range(len(item) - length + 1)
            if item
        ]
        for offset in range(len(words)):
            if words[offset : offset + length] in ngrams:
                expected_positions.update(range(offset, offset + length))
                expected_items.add(item_id)
    spans, matched_items, longest_match = SuffixAutomaton(
        list(enumerate(items)), window
    ).scan(words)
    assert {
        position for start, end in spans for position in range(start, end)
    } == expected_positions
    assert matched_items == expected_items
    substrings = (
        b"".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    )
    assert longest_match == max(
        (
            len(substring)
            for substring in substrings
            if any(substring in b"".join(item) for item in items)
        ),
        default=0,
    )


@pytest.mark.parametrize("block_words", [400_000, 900])
def test_find_contamination_reports_expected_hits_and_items(spark, block_words):
    long_item = generate_text(1, 2100).split()
    items = [
        (10, " ".join(long_item)),
        (9, "Où_est-il?"),
        (9, "où est il"),
        (None, "no id"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        None,
        "",
        "x OÙ est il, où EST...il; no id",
        " ".join(long_item[:12]),
        "start " + " ".join(long_item[990:1020]).upper() + " où est il end",
        generate_text(2, 57, "xyz") + " où est il",
        generate_text(2, 58, "xyz") + " où est il",
    ]
    rule = ContaminationRule(block_words=block_words)
    result_df = find_contamination(
        with_conflicting_columns(make_documents(spark, [*texts, (6, texts[6])])),
        benchmark(spark, items),
        rule,
    )
    assert collect_rows(
        result_df,
        "doc_id",
        "n_words",
        "n_hit",
        "longest_match",
        "items",
        "contaminated",
    ) == [
        (0, 0, 0, 0, [], False),
        (1, 0, 0, 0, [], False),
        (2, 9, 5, 3, ["9"], True),
        (3, 12, 0, 12, [], False),
        (4, 35, 33, 13, ["10", "9"], True),
        (5, 60, 3, 3, ["9"], True),
        (6, 61, 3, 3, ["9"], False),
        (6, 61, 3, 3, ["9"], False),
    ]
    clean_texts = dict(result_df.select("doc_id", "clean_text").collect())
    assert [clean_texts[doc_id] for doc_id in range(5)] == [
        None,
        "",
        "x OÙ est il, ",
        texts[3],
        "start  end",
    ]
    assert_conflicting_columns_preserved(result_df)


def test_drops_contaminated_documents_and_strips_matches_from_long_ones(spark):
    filler = generate_text(3, 100_000, "xyz")
    rows = [
        (0, "the question", 12),
        (1, f"{filler} The Question.", 0),
        (2, "clean", 99),
        (3, None, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, n_chars long"), "contaminated"
    )
    decontaminated_df = decontaminate(
        docs_df, benchmark(spark, [(1, "the question")]), length="n_chars"
    )
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert collect_rows(decontaminated_df, "doc_id", "text", "n_chars") == [
        (1, f"{filler} .", len(filler) + 2),
        *rows[2:],
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    assert collect_rows(
        find_contamination(make_documents(spark, ["a b"]), benchmark(spark, [])),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert (
        decontaminate(make_documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
