"""Test suffix tree scoring and context pruning against a dictionary-based reference model."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.support import (
    collect_id_text_pairs,
    ascii_lower,
    make_documents,
    split_words,
)
from tests.support import assert_same_rows
from wattmill.llm.jobs import suffix_tree_scores
from wattmill.llm.suffix_tree import SuffixTree, TreeSettings


def tokens_of(text):
    return ["\n", *split_words(ascii_lower(text)), "\n"]


def reference_scores(train_texts, docs_to_score, settings):
    next_token_counts = defaultdict(Counter)
    for tokens in map(tokens_of, train_texts):
        for end in range(1, len(tokens)):
            for depth in range(min(settings.max_depth, end) + 1):
                next_token_counts[tuple(tokens[end - depth : end])][tokens[end]] += 1
    root_counts = next_token_counts[()]
    total_tokens = next_token_counts[()].total()

    @cache
    def get_context_stats(context):
        counts = next_token_counts.get(context, Counter())
        frequent = {token: n for token, n in counts.items() if n >= settings.min_count}
        total = counts.total()
        rare_count = counts.total() - sum(frequent.values())
        rare_mass = max(
            1 - sum(probability(token, context[1:]) for token in frequent), 1e-16
        )
        terms = [(n, probability(token, context[1:])) for token, n in frequent.items()]
        divergence = sum(
            n * math.log(n / total / p)
            for n, p in [*terms, (rare_count, rare_mass)]
            if n
        )
        if frequent and divergence >= settings.min_divergence * len(frequent):
            return frequent, total, rare_count / rare_mass

    def probability(token, context):
        if not context:
            return (root_counts[token] + 0.1) / (
                total_tokens + 0.1 * (len(root_counts) + 1)
            )
        backoff = probability(token, context[1:])
        prior = settings.prior_weight
        if not get_context_stats(context):
            return backoff
        frequent, total, backoff_scale = get_context_stats(context)
        return (frequent.get(token, backoff_scale * backoff) + prior * backoff) / (
            total + prior
        )

    for doc_id, text in docs_to_score:
        tokens = tokens_of(text)
        ends = range(1, len(tokens))
        contexts = [
            tuple(tokens[max(0, end - settings.max_depth) : end]) for end in ends
        ]
        yield (
            doc_id,
            len(ends),
            sum(token in root_counts for token in tokens[1:]),
            sum(math.log10(probability(token, ())) for token in tokens[1:]),
            sum(math.log10(probability(*pair)) for pair in zip(tokens[1:], contexts)),
        )


def make_second_order_texts(count):
    """Generate texts where two words determine the third, but one alone is a weak predictor."""
    rng = random.Random(4)
    trigrams = [f"p{a} q{b} r{(a + b) % 3}" for a in range(3) for b in range(3)]
    return [" ".join(rng.choices(trigrams, k=10)) for _ in range(count)]


def test_scores_match_reference_implementation(corpus):
    docs = corpus.filter("coalesce(doc_id % 1000, 0) < 200")
    settings = TreeSettings(min_count=3)
    train_df = docs.filter("coalesce(doc_id % 5, 1) != 0")
    scores = SuffixTree.learn(train_df, settings).score(docs).drop("mean_depth")
    texts = [text for _, text in collect_id_text_pairs(train_df)]
    assert_same_rows(
        scores, reference_scores(texts, collect_id_text_pairs(docs), settings)
    )


def test_keeps_longer_contexts_only_when_predictive(spark):
    texts = make_second_order_texts(220)
    train_df = make_documents(spark, texts[20:])
    test_df = make_documents(spark, texts[:20])
    scores = SuffixTree.learn(train_df).score(test_df).collect()
    expected = reference_scores(texts[20:], enumerate(texts[:20]), TreeSettings())
    assert_same_rows([row[:5] for row in scores], expected)
    # Only two words per trigram are random (1 in 3); a first-order model incurs loss on all three.
    assert all(
        -26 < row.score / math.log10(3) < -20 and 1 < row.mean_depth < 3
        for row in scores
    )


def test_scores_are_independent_of_broadcast_size(spark):
    docs = make_documents(spark, make_second_order_texts(100))
    tree = SuffixTree.learn(docs.filter("doc_id > 5"))
    scores = tree.score(docs).collect()
    for broadcast_limit, filter_words in [(0, 1000), (12, 1)]:
        assert_same_rows(tree.score(docs, broadcast_limit, filter_words), scores)


def test_all_tokens_are_unknown_with_empty_training_set(spark, no_documents):
    scores = SuffixTree.learn(no_documents).score(make_documents(spark, ["a b", None]))
    assert_same_rows(scores, [(0, 3, 0, 0.0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0, 0.0)])


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    scores = suffix_tree_scores(spark, sample).collect()
    held_out = [row for row in scores if row.held_out]
    assert len(held_out) == pytest.approx(len(scores) / 10, rel=0.3)
    assert scores[0].train_tokens == sum(
        row.n_tokens for row in scores if not row.held_out
    )
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)
