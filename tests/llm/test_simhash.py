"""Tests that Golay keys find all pairs within Hamming distance 3 and components match brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    row_counts,
    collect_id_text_pairs,
    reference_component_ids,
    ascii_lower,
    split_words,
)
from wattmill.llm import simhash
from wattmill.llm.components import find_component_roots
from wattmill.llm.golay import KEY_PLANS, GolayKeys
from wattmill.llm.jobs import golay_simhash


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    bit_columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def signed(value):
    return value - (value >> 63 << 64)


def near(first, second, distance=3):
    return ((first ^ second) % 2**64).bit_count() <= distance


def reference_components(docs):
    pairs = collect_id_text_pairs(docs)
    ids = [doc_id for doc_id, _ in pairs]
    fingerprints = [reference_simhash(text) for _, text in pairs]
    return list(
        zip(ids, fingerprints, reference_component_ids(ids, fingerprints, near))
    )


def test_golay_code_is_perfect():
    home_keys = GolayKeys().home(np.arange(1 << 23, dtype=np.int32))
    assert np.bincount(home_keys).tolist() == [2048] * 4096


def test_blocking_keys_cover_all_error_patterns_up_to_three_bits():
    bit_flips = [bits for count in range(4) for bits in combinations(range(64), count)]
    error_masks = np.array(
        [signed(sum(1 << bit for bit in bits)) for bits in bit_flips]
    )
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, len(error_masks))
    golay = GolayKeys()
    matched = np.zeros(len(error_masks), bool)
    for plan in range(len(KEY_PLANS)):
        join_sides = golay.keys(fingerprints, plan), golay.keys(
            fingerprints ^ error_masks, plan
        )
        for (keys, row_indices, _), (other_keys, _, is_home) in (
            join_sides,
            join_sides[::-1],
        ):
            matched[row_indices[keys == other_keys[is_home][row_indices]]] = True
    assert matched.all()


@pytest.mark.parametrize(("distance", "lot_size"), [(3, 2048), (3, 8), (1, 8)])
def test_preserves_connectivity_with_skewed_keys_and_long_chains(
    spark, distance, lot_size
):
    rng, fingerprints = random.Random(distance), []
    for lookback in (1, 3, 1000, 1000):
        variants = [rng.getrandbits(64)]
        for _ in range(150):
            flipped_bits = rng.sample(range(64), rng.choice([1, 1, 2, 3, 3, 4]))
            variants.append(
                rng.choice(variants[-lookback:]) ^ sum(1 << bit for bit in flipped_bits)
            )
        fingerprints += map(signed, variants)
    fingerprints = sorted(set(fingerprints))
    nodes = spark.createDataFrame(zip(fingerprints), "node long")
    roots = dict(
        find_component_roots(
            simhash.find_spanning_edges(nodes, distance, lot_size)
        ).collect()
    )
    expected = reference_component_ids(
        fingerprints, fingerprints, lambda a, b: near(a, b, distance)
    )
    assert [roots.get(value, value) for value in fingerprints] == expected


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    fingerprints = [
        signed(sum(1 << bit for bit in bits)) for bits in combinations(range(64), 2)
    ]
    edge_count = simhash.find_spanning_edges(
        spark.createDataFrame(zip(fingerprints), "node long")
    ).count()
    assert edge_count < sum(near(*pair) for pair in combinations(fingerprints, 2)) / 5


def test_job_matches_brute_force(spark, sample, documents):
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_components(documents)
    ]
    assert row_counts(golay_simhash(spark, sample)) == row_counts(expected)
    assert any(doc_id != component for doc_id, _, component in expected)


@pytest.mark.parametrize("name", ["odd_documents", "no_documents"])
def test_clusters_and_deduplicates_edge_cases_and_empty_input(request, name):
    docs = request.getfixturevalue(name)
    expected = [
        (doc_id, signed(fingerprint), component)
        for doc_id, fingerprint, component in reference_components(docs)
    ]
    assert row_counts(simhash.near_duplicate_components(docs)) == row_counts(expected)

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (row.doc_id, signed(reference_simhash(row.text)))
        for row in deduplicated_df.collect()
    ]
    assert row_counts(actual) == row_counts(
        {
            (doc_id, fingerprint)
            for doc_id, fingerprint, component in expected
            if doc_id == component
        }
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 3"):
        simhash.find_spanning_edges(spark.range(1).toDF("node"), max_distance=4)
