"""Tests for Burrows-Wheeler transforms, BWT merging and substring deduplication, checked against brute force."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motefield.llm.anchors import anchored_pieces
from motefield.llm.bwt import MergedShards, transform
from motefield.llm.repeats import RepeatSearchConfig, remove_repeats
from tests.comparison import sort_rows
from tests.llm.corpora import make_documents, generate_text, with_conflicting_columns

BYTE_STRINGS = st.lists(st.sampled_from([0, 97, 255]), max_size=30).map(bytes)


def reference_remove_repeats(rows, window):
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[offset : offset + window]
        for data in encoded_texts
        for offset in range(len(data) - window + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        repeat_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window + 1):
            if window_counts[data[offset : offset + window]] > 1:
                repeat_mask[offset : offset + window] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(data), list(
            zip(boundaries[::2], boundaries[1::2])
        ), np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()


def assert_removes_repeats(spark, texts, config):
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    actual = remove_repeats(
        with_conflicting_columns(make_documents(spark, rows), "spans", "owner"), config
    ).collect()
    assert sort_rows(map(tuple, actual)) == sort_rows(
        reference_remove_repeats(rows, config.window)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=3), min_size=1, max_size=4),
    st.integers(1, 32),
)
def test_bwt_merge_matches_brute_force_suffix_order_and_lcp(shards, depth):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (string[offset:], i, offset)
        for i, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    assert transform(strings).tolist() == [
        strings[i][offset - 1] + 1 if offset else 0 for _, i, offset in suffixes
    ]

    shard_bwts = [transform(shard) for shard in shards]
    merged = MergedShards(shard_bwts, depth)
    lcp_lengths = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert merged.common.tolist() == [
        0,
        *(min(length, depth) for length in lcp_lengths),
    ]
    assert (
        np.concatenate(shard_bwts)[
            np.argsort(MergedShards(shard_bwts, 32).block)
        ].tolist()
        == transform(strings).tolist()
    )

    prefix_counts = Counter(
        suffix[:depth] for suffix, _, _ in suffixes if len(suffix) >= depth
    )
    repeat_mask = merged.in_text_order(
        merged.repeated_rows(), np.array([len(string) for string in strings])
    )
    assert repeat_mask.tolist() == [
        prefix_counts[string[offset : offset + depth]] > 1
        for string in strings
        for offset in range(len(string))
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(BYTE_STRINGS, max_size=4), st.integers(1, 10), st.integers(0, 6))
def test_pieces_cover_each_window_once_and_equal_windows_share_an_anchor(
    strings, anchor_size, slack
):
    window, anchor_by_window = anchor_size + slack, {}
    for string in strings:
        covered_offsets = []
        for pieces in anchored_pieces(string, window, anchor_size):
            for start, end, anchor, _ in pieces.T.tolist():
                offsets = range(start, end - window + 1)
                covered_offsets += offsets
                assert all(
                    anchor_by_window.setdefault(
                        string[offset : offset + window], anchor
                    )
                    == anchor
                    for offset in offsets
                )
        assert covered_offsets == list(range(len(string) - window + 1))


def test_removes_200_byte_repeats_from_edge_case_texts(spark):
    passage = generate_text(0, 80)
    long_text = generate_text(1, 14_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "né " * 30_000,
        f"<{passage[:199]}>",
        f"[{passage[100:300]}]",
        f"{generate_text(2, 50)} {passage} {generate_text(3, 50)}",
        f"{generate_text(4, 45)}|{generate_text(5, 9)}|{generate_text(4, 45)}",
        long_text,
        long_text[32_600:33_000] + "é",
        long_text[:120],
        long_text[120:240],
        (None, generate_text(6, 60)),
        (None, generate_text(7, 60)),
        (77, generate_text(8, 60)),
        (77, generate_text(8, 60)),
        (77, generate_text(9, 60)),
    ]
    assert_removes_repeats(spark, texts, RepeatSearchConfig())


def test_removes_repeated_passage_whose_contexts_overflow_one_bucket(spark):
    passage = generate_text(0, 12)
    texts = [
        f"{generate_text(n, 6)}{passage[n % 9 : 30 + n % 37]}{generate_text(-n - 1000, 6, 'ab')}"
        for n in range(1, 150)
    ]
    assert_removes_repeats(
        spark,
        texts,
        RepeatSearchConfig(window=40, anchor=6, bucket_bytes=400, shards=3),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0


def test_rejects_anchor_longer_than_window():
    with pytest.raises(ValueError):
        RepeatSearchConfig(window=10, anchor=11)
