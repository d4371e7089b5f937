"""Tests for SpotSigs signature extraction and lossless pruning in the similarity join."""

import random

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.llm.support import (
    row_counts,
    collect_id_text_pairs,
    reference_component_ids,
    make_documents,
    generate_text,
)
from tests.support import physical_plan
from wattmill.llm import spot_signatures
from wattmill.llm.spot_signatures import (
    BLOCK_SIZE,
    SpotSettings,
    are_similar,
    length_band,
    jaccard_similarity,
    signature_set,
    cluster_similar_documents,
)


def reference_signatures(text, settings=SpotSettings()):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    anchors = set(settings.anchors) & set(words)
    signatures = set()
    following_words = []
    for word in reversed(words):
        if word in anchors or not anchors:
            signatures.add(
                (word, *following_words[settings.distance - 1 :: settings.distance])
            )
        if word not in anchors:
            following_words = [word, *following_words][
                : settings.chain_length * settings.distance
            ]
    return frozenset(signatures)


def jaccard(left, right):
    intersection_size = len(left & right)
    return (
        intersection_size / (len(left) + len(right) - intersection_size)
        if left or right
        else 1.0
    )


def reference_classes(docs, threshold):
    pairs = collect_id_text_pairs(docs)
    ids = [doc_id for doc_id, _ in pairs]
    signature_sets = [reference_signatures(text) for _, text in pairs]
    return row_counts(
        zip(
            ids,
            reference_component_ids(
                ids, signature_sets, lambda a, b: jaccard(a, b) >= threshold
            ),
        )
    )


def make_near_duplicate_texts():
    """Generate groups of near duplicates by repeatedly applying a small edit to an earlier text."""
    rng, texts = random.Random(7), []
    for _ in range(12):
        variants = [
            generate_text(rng, rng.choice([6, 20, 60, 150]), vocabulary=40).split()
        ]
        for _ in range(20):
            words = list(rng.choice(variants[-3:]))
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(4)] = generate_text(
                rng, rng.randrange(6), 40
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    return texts


def test_signature_chains_skip_stopwords():
    assert reference_signatures("At a rally to kick off the campaign") == {
        *(("at", "rally", "kick"), ("a", "rally", "kick")),
        *(("to", "kick", "off"), ("the", "campaign")),
    }


@pytest.mark.parametrize(
    "spots", [SpotSettings(), SpotSettings(["the", "is"], chain_length=3, distance=2)]
)
def test_signature_jaccard_similarity_matches_reference(spark, odd_documents, spots):
    texts = [
        None,
        *(text for _, text in collect_id_text_pairs(odd_documents)),
        *make_near_duplicate_texts(),
    ]
    pairs = spark.createDataFrame(zip(texts, texts[1:]), "a string, b string")
    left = signature_set("a", spots)
    right = signature_set("b", spots)
    metric_cols = (
        F.size(left),
        jaccard_similarity(left, right),
        are_similar(left, right),
    )
    scored_df = pairs.select("a", "b", *metric_cols)
    assert "Python" not in physical_plan(scored_df).replace(
        "applySchemaToPythonRDD", ""
    )
    for a, b, size, similarity, is_similar in scored_df.collect():
        assert size == len(reference_signatures(a, spots))
        assert similarity == jaccard(
            reference_signatures(a, spots), reference_signatures(b, spots)
        )
        assert is_similar == (similarity >= 0.8)


def test_length_filter_prunes_only_pairs_that_cannot_reach_threshold(spark):
    four, five, six = (lit(list(range(size))) for size in (4, 5, 6))
    row = (
        spark.range(1)
        .select(jaccard_similarity(four, five, 0.8), jaccard_similarity(four, six, 0.8))
        .first()
    )
    assert tuple(row) == (0.8, 0.0)
    band_gap = length_band(expr("(id * 5) DIV 4")) - length_band(col("id"))
    assert spark.range(100_000).agg(F.max(band_gap)).first()[0] == 1


@pytest.mark.parametrize(
    ("threshold", "lot_size"), [(0.5, BLOCK_SIZE), (0.8, BLOCK_SIZE), (0.8, 1)]
)
def test_transitive_near_duplicate_clusters_match_brute_force(
    spark, threshold, lot_size
):
    docs = make_documents(spark, make_near_duplicate_texts())
    clusters = cluster_similar_documents(docs, threshold, lot_size=lot_size)
    assert row_counts(clusters) == reference_classes(docs, threshold)


def test_large_cluster_requires_few_comparisons_per_document(spark, monkeypatch):
    def make_variant(doc_id):
        """Return a text that is similar to the original but rarely to any other variant."""
        edited_positions = random.Random(doc_id).sample(range(40), 4 if doc_id else 0)
        return " ".join(
            f"the w{n} v{doc_id if n in edited_positions else 0}" for n in range(40)
        )

    def verify_spy(pairs, *args):
        comparison_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    comparison_counts = []
    original_verify = spot_signatures._verified
    monkeypatch.setattr(spot_signatures, "_verified", verify_spy)
    docs = make_documents(spark, map(make_variant, range(600)))
    assert (
        row_counts(cluster_similar_documents(docs))
        == reference_classes(docs, 0.8)
        == row_counts((n, 0) for n in range(600))
    )
    assert sum(comparison_counts) < 3 * 600


def test_only_candidate_signature_sets_reach_verification(spark, monkeypatch):
    def make_text(doc_id, num_shared):
        """Build a text with 50 signatures, `num_shared` of which come from a shared passage."""
        return " ".join(
            f"the w{n} v{0 if n < num_shared else doc_id + 1}" for n in range(50)
        )

    def verify_spy(pairs, signature_sets, threshold):
        input_counts.append(
            (signature_sets.count(), pairs.filter("node != other").distinct().count())
        )
        return original_verify(pairs, signature_sets, threshold)

    input_counts = []
    original_verify = spot_signatures._verified
    monkeypatch.setattr(spot_signatures, "_verified", verify_spy)
    shared_counts = [49, 49, *[41] * 10, *[20] * 100]
    docs = make_documents(
        spark,
        [
            make_text(doc_id, num_shared)
            for doc_id, num_shared in enumerate(shared_counts)
        ],
    )
    assert row_counts(cluster_similar_documents(docs)) == reference_classes(docs, 0.8)
    assert input_counts == [(12, 1), (12, 0)]


def test_cluster_assignments_match_brute_force(corpus):
    assert row_counts(cluster_similar_documents(corpus)) == reference_classes(
        corpus, 0.8
    )
