"""Tests for exact text statistics, quality model generalisation and monotonic constraints."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import make_documents, split_words
from wattmill.llm.boosting import BoostingSettings, fit_forest
from wattmill.llm.corpus import read_corpus_table
from wattmill.llm.jobs import boosted_quality
from wattmill.llm.quality import QualityModel, text_statistics

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        len(set(words)),
        max(Counter(words).values(), default=0),
    )


def test_statistics_match_reference(corpus):
    for text, statistics in corpus.select("text", text_statistics("text")).collect():
        assert statistics[:8] == reference_statistics(text)


def test_ngrams_do_not_cross_document_boundaries(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(16))) for _ in range(300)]
    for text, statistics in (
        make_documents(spark, texts).select("text", text_statistics("text")).collect()
    ):
        assert statistics[:8] == reference_statistics(text)


def test_falls_back_to_base_rules_without_labels(spark, no_documents):
    def make_unique_words(count):
        return " ".join(f"w{n}" for n in range(count))

    repeated_ngram = "a b c d e a b c d e "
    cases = {None: False, make_unique_words(9): False, make_unique_words(10): True}
    cases |= {
        repeated_ngram + make_unique_words(40): True,
        repeated_ngram + make_unique_words(39): False,
    }
    model = QualityModel.learn(no_documents, spark.createDataFrame([], LABELS_SCHEMA))
    for text, prediction in (
        make_documents(spark, cases).select("text", model.judge("text")).collect()
    ):
        assert (prediction.kept, prediction.base_failed) == (
            cases[text],
            not cases[text],
        )
        assert prediction.score == 0.5


def test_classifies_every_row_with_edge_case_labels_and_documents(spark, odd_documents):
    labels = [
        (None, 1),
        (14, None),
        (15, 1),
        (15, 0),
        (16, 1),
        (17, 1),
        (17, 1),
        (999, 0),
    ]
    model = QualityModel.learn(
        odd_documents, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    # One negative and four positive examples, with add-one smoothing; too few for any tree split.
    assert model.forest.bias == pytest.approx(np.log(5 / 2))
    predictions = odd_documents.select(model.judge("text")["kept"]).collect()
    assert len(predictions) == odd_documents.count()
    assert {is_kept for (is_kept,) in predictions} == {True, False}


def test_model_trained_on_capped_sample_generalises_to_held_out_documents(
    spark, sample_root
):
    docs, labels = (
        read_corpus_table(spark, str(sample_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = QualityModel.learn(
        docs, labels.filter("doc_id % 4 > 0"), max_training_rows=1000
    )
    held_out_df = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    rows = held_out_df.select("quality", model.judge("text")).collect()
    model_accuracy = np.mean(
        [(prediction.score >= 0.5) == quality for quality, prediction in rows]
    )
    rules_accuracy = np.mean(
        [prediction.base_failed != quality for quality, prediction in rows]
    )
    assert model_accuracy > 0.95 and model_accuracy > rules_accuracy + 0.03


def test_job_rejects_documents_that_fail_base_rules(spark, sample):
    rows = boosted_quality(spark, sample).collect()
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        0.7
        < np.mean([row.kept for row in rows])
        < np.mean([not r.base_failed for r in rows])
    )


def test_predictions_respect_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = (
        features[:, 0]
        + 0.3 * np.sin(12 * features[:, 0])
        - features[:, 1]
        + np.sin(6 * features[:, 2])
    )
    labels = signal + rng.normal(0, 0.2, 3000) > 0

    def compute_slopes(forest, feature_index):
        grid = np.repeat(rng.random((40, 1, 3)), 100, axis=1)
        grid[:, :, feature_index] = np.linspace(-0.1, 1.1, 100)
        return np.diff(forest.probability(grid.reshape(-1, 3)).reshape(40, 100))

    settings = BoostingSettings(trees=30)
    constrained, unconstrained = (
        fit_forest(features, labels, constraints, settings)
        for constraints in ([1, -1, 0], [0, 0, 0])
    )
    assert (
        compute_slopes(constrained, 0).min() >= -1e-12
        and compute_slopes(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_slopes(constrained, 2).min() < 0 < compute_slopes(constrained, 2).max()
        and compute_slopes(unconstrained, 0).min() < 0
    )
    assert np.mean((constrained.probability(features) > 0.5) == labels) > 0.88
