"""Tests for SimHash fingerprints, Golay keys and near-duplicate groups, checked against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from motefield.llm import golay
from motefield.llm.components import label_components_by_min_node
from motefield.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from motefield.session import temporary_settings
from tests.comparison import collect_rows, collect_values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            " ".join(words[offset : offset + 3])
            for offset in range(max(len(words) - 2, 1))
        ]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def reference_duplicate_groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_words_within_hamming_distance_two_share_a_golay_key(spark):
    centres = [0, *random.Random(1).sample(range(1 << 23), 11)]
    words = {
        centre ^ flip_mask
        for centre in centres
        for flip_mask in golay.flip_patterns(23, 2)
    }
    words_df = table(spark, [(word,) for word in words], "word long")
    keys_by_word = dict(
        words_df.select("word", golay.codeword_indices(F.col("word"))).collect()
    )
    assert {len(keys) for keys in keys_by_word.values()} == {1, 6}
    for centre in centres:
        assert all(
            set(keys_by_word[centre]) & set(keys_by_word[centre ^ flip_mask])
            for flip_mask in golay.flip_patterns(23, 2)
        )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(1, 2), (2, 1), (2, 5), (2, 1000), (3, 8), (4, 1000)]
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_size
):
    rng, values = random.Random(distance), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([2, 3, 20])):
            values.add(to_signed_int64(value))
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
    fingerprints = dict(enumerate(values))
    fingerprints_df = table(
        spark, list(fingerprints.items()), "node long, fingerprint long"
    )
    edges = build_fingerprint_edges(
        fingerprints_df, SimHashConfig(max_distance=distance, bucket_size=bucket_size)
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_duplicate_groups(fingerprints, distance)


def test_labels_components_of_path_and_star_graphs_across_arrow_batches(spark):
    path_nodes = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((leaf, 500) for leaf in range(300, 600)),
        (900, 900),
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        components_df = label_components_by_min_node(
            table(spark, edges, "a long, b long")
        )
        assert dict(components_df.collect()) == reference_connected_components(
            {node for edge in edges for node in edge}, edges
        )


def test_groups_match_brute_force_on_edge_case_texts(spark, either_plan):
    base_text = generate_text(1, 1500)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É two",
        "é two",
        "a b c d",
        base_text,
        base_text.upper(),
        generate_text(2, 70_000),
    ]
    texts += [f"{base_text} {generate_text(seed, seed)}" for seed in range(1, 12)] + [
        "so many copies"
    ] * 60
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in enumerate(texts)
    }
    groups = reference_duplicate_groups(fingerprints, 2)
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    assert collect_rows(near_duplicate_groups(make_documents(spark, texts))) == [
        (doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in fingerprints
    ]


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    rows = [
        (5, "the same text"),
        (3, "The same  text"),
        (None, "the same text"),
        (8, "other"),
        (8, "other"),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_documents(spark, rows), "fingerprint", "component_id"
        )
    )
    assert collect_values(deduplicated_df, "doc_id") == [None, 3, 8, 9]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
