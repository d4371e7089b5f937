"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model of the corpus. A context (the last few tokens) becomes a state of the
tree if its next-token distribution diverges from that of its suffix. Each token is scored using
the longest state that matches the preceding tokens.

The tree is a Spark table that grows with the corpus. It stores each state's log probability deltas
relative to the next shorter state. Along a path from the root, these deltas sum to the longest
state's prediction, so a text's score is a sum over its n-grams. The most frequent n-grams are
broadcast and the rest are joined, which affects the query plan but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from wattmill.functions.numeric import null_to_zero
from wattmill.llm.batches import (
    segment_offsets,
    segment_ids,
    cache_per_worker,
    segment_positions,
    iter_text_chunks,
)
from wattmill.llm.corpus import select_id_and_text, text_or_empty
from wattmill.llm.key_filter import MAX_WORDS, BloomFilter
from wattmill.llm.words import TokenizedTexts
from wattmill.operators.projection import union_by_name
from wattmill.session import default_settings, stage

# Terminates every text and is the context of its first word. Words never contain whitespace.
END_TOKEN = b"\n"
# Additive smoothing at the root, applied to each known token and to one shared unknown class.
PSEUDO_COUNT = 0.1
# Broadcast limit, applied separately to unigrams and to higher-order n-grams.
MAX_BROADCAST_NGRAMS = 1_000_000
# An n-gram's contribution to a text's known token count, log10 probability at the root, gain of
# the tree over the root, and total state depth.
_SCORE_TERMS = ("known", "lift", "gain", "depth")
# Each level is staged, so its shuffle files can be removed without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for training a suffix tree.

    `max_depth` is the maximum context length. A context explicitly lists the tokens that follow it
    at least `min_count` times; unlisted tokens share one class and back off to the suffix's
    distribution. A context is retained if its count times the Kullback-Leibler divergence from its
    suffix is at least `min_divergence` nats per listed token. Its distribution is smoothed with
    `prior_weight` pseudo-observations from its suffix.
    """

    max_depth: int = 3
    min_count: int = 20
    min_divergence: float = 2.0
    prior_weight: float = 50.0


@dataclass(frozen=True)
class SuffixTree:
    """A trained probabilistic suffix tree.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. `runs` holds
    the 64-bit hash `key`, the `count` and the score terms of every n-gram that affects a score.
    """

    runs: DataFrame
    depth: int
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def learn(
        cls, docs: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> SuffixTree:
        """Train on the full `text` column, with one pass per n-gram order.

        Null texts are treated as empty and rows are not deduplicated. If the input is empty, every
        token is unknown and has probability 1.
        """
        texts = docs.select(text_or_empty("text").alias("text"))
        count = col("count")
        with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            unigrams = stage(
                _count_ngrams(texts, 1, None).select(col("token").alias("key"), count)
            )
            total_tokens, vocab_size = unigrams.agg(
                null_to_zero(F.sum(count)), F.count("*")
            ).first()
            lift = log10(count / PSEUDO_COUNT + 1)
            term_dfs = [
                unigrams.withColumns(
                    dict(zip(_SCORE_TERMS, map(lit, (1.0, lift, 0.0, 0.0))))
                )
            ]

            unigram_prob = (count + PSEUDO_COUNT) / _root_mass(total_tokens, vocab_size)
            zero = lit(0).cast("long")
            level = unigrams.withColumns(
                {"suffix": zero, "probability": unigram_prob, "state": zero}
            )
            level, depth = level.where(count >= settings.min_count), 0
            while depth < settings.max_depth and not level.isEmpty():
                depth += 1
                level, deltas = _build_next_level(texts, level, depth, settings)
                term_dfs.append(deltas)
            term_sums = [null_to_zero(F.sum(term)).alias(term) for term in _SCORE_TERMS]
            ngrams = stage(
                union_by_name(term_dfs)
                .groupBy("key")
                .agg(F.max(count).alias("count"), *term_sums)
            )
        return cls(ngrams, depth, total_tokens, vocab_size)

    def score(
        self,
        docs: DataFrame,
        max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
        max_filter_words: int = MAX_WORDS,
    ) -> DataFrame:
        """Score each row's full `text`, treating null as empty. Only `doc_id` and `text` are read.

        Returns one row per input row, including duplicate and null ids: `doc_id`, `n_tokens`,
        `n_known` (tokens seen in training), `base_score` and `score` (log10 probability at the root
        and under the full tree) and `mean_depth` (mean length of the states used).
        """
        frequent_ngrams = _collect_frequent_ngrams(
            self.runs, self.train_tokens, max_broadcast_ngrams
        )
        bloom_filter = BloomFilter.of(self.runs, max_filter_words)
        max_order = self.depth + 1
        get_scorer = cache_per_worker(
            lambda: _Scorer(frequent_ngrams, bloom_filter, max_order)
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (get_scorer().score(chunk) for chunk in iter_text_chunks(batches))

        term_fields = ", ".join(f"{term} double" for term in _SCORE_TERMS)
        schema = f"doc_id long, n_tokens long, {term_fields}, others array<long>"
        partial_scores = select_id_and_text(docs).mapInArrow(score_partition, schema)
        # Staging keeps the row ids stable across both downstream reads and any task retries.
        partial_scores = stage(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        tail_scores = (
            partial_scores.select("row", explode("others").alias("key"))
            .join(self.runs, "key")
            .groupBy("row")
            .agg(
                struct(*[F.sum(term).alias(term) for term in _SCORE_TERMS]).alias(
                    "joined"
                )
            )
        )
        n_known, lift, gain, depth = (
            col(term) + null_to_zero(f"joined.{term}") for term in _SCORE_TERMS
        )
        unknown_log_prob = math.log10(
            PSEUDO_COUNT / _root_mass(self.train_tokens, self.distinct_tokens)
        )
        base_score = col("n_tokens") * unknown_log_prob + lift
        return partial_scores.join(tail_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            n_known.cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + gain).alias("score"),
            (depth / col("n_tokens")).alias("mean_depth"),
        )


def _root_mass(total_tokens: int, vocab_size: int) -> float:
    return total_tokens + PSEUDO_COUNT * (vocab_size + 1)


def _extend_ngram_hash(ngram_col: str, token_col: str) -> Column:
    """Extend an n-gram hash by one token, matching `_iter_ngram_hashes`: rotate one bit, then XOR."""
    return expr(f"({ngram_col} << 1 | {ngram_col} >>> 63) ^ {token_col}")


def _hash_tokens(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text token counts, with `END_TOKEN` at both ends of each text."""
    words = TokenizedTexts.of(pc.ascii_lower(chunk["text"]))
    vocab = [
        *words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False),
        END_TOKEN,
    ]
    hashes = np.fromiter(map(xxh64_intdigest, vocab), np.uint64).view(np.int64)
    padded_codes = np.insert(
        words.codes, np.repeat(words.offsets, 2)[1:-1], len(words.distinct)
    )
    return hashes[padded_codes], words.sizes + 2


def _iter_ngram_hashes(tokens: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n = 0, 1, 2 and so on."""
    hashes = np.zeros_like(tokens)
    while True:
        yield hashes
        prefix_hashes = np.roll(hashes, 1)
        hashes = (prefix_hashes << 1 | (prefix_hashes < 0)) ^ tokens


def _count_ngrams(
    texts: DataFrame, order: int, get_bloom_filter: Callable[[], BloomFilter] | None
) -> DataFrame:
    """Count n-grams by `context` and `token`, skipping any whose prefix or suffix fails the filter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens, sizes = _hash_tokens(chunk)
            lower_order_hashes = next(
                islice(_iter_ngram_hashes(tokens), order - 1, None)
            )
            mask = segment_positions(sizes) >= max(order - 1, 1)
            if get_bloom_filter:
                maybe_frequent = get_bloom_filter().may_hold(lower_order_hashes)
                mask &= maybe_frequent & np.roll(maybe_frequent, 1)
            ngrams = pa.table(
                {"context": np.roll(lower_order_hashes, 1)[mask], "token": tokens[mask]}
            )
            grouped = ngrams.group_by(ngrams.column_names, use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, "context long, token long, count_all long"
    )
    return partial_counts.groupBy("context", "token").agg(
        F.sum("count_all").alias("count")
    )


def _build_next_level(
    texts: DataFrame, prev_level: DataFrame, depth: int, settings: TreeSettings
) -> tuple[DataFrame, DataFrame]:
    """Prune and smooth the contexts of `depth` tokens; return the new level and its score deltas.

    A level holds frequent n-grams, each with the key of its `suffix`, the `probability` of its last
    token, and the length of the `state` that predicts it.
    """
    # Nearly all tokens in a text are frequent, so a Bloom filter only helps for longer contexts.
    bloom_filter = BloomFilter.of(prev_level) if depth > 1 else None
    ngram_counts = _count_ngrams(
        texts, depth + 1, bloom_filter and cache_per_worker(lambda: bloom_filter)
    )
    contexts = prev_level.selectExpr(
        "key AS context", "count AS total", "suffix AS shortened"
    )
    suffixes = prev_level.selectExpr(
        "key AS suffix", "probability AS inherited", "state"
    )
    count = col("count")
    total = col("total")
    backoff_prob = col("inherited")
    ngrams = stage(
        ngram_counts.where(count >= settings.min_count)
        .join(contexts, "context")
        .withColumn("suffix", _extend_ngram_hash("shortened", "token"))
        .join(suffixes, "suffix")
    )

    def smoothed_ratio(observed: Column, expected_prob: Column) -> Column:
        return (observed / expected_prob + settings.prior_weight) / (
            total + settings.prior_weight
        )

    def divergence(observed: Column, expected_prob: Column) -> Column:
        return null_to_zero(observed * log(observed / (total * expected_prob)))

    unlisted_stats = total - F.sum(count), greatest(
        1 - F.sum(backoff_prob), lit(math.ulp(1))
    )
    total_divergence = F.sum(divergence(count, backoff_prob)) + divergence(
        *unlisted_stats
    )
    states = stage(
        ngrams.groupBy("context", total)
        .agg(
            (total_divergence >= settings.min_divergence * F.count("*")).alias(
                "retained"
            ),
            smoothed_ratio(*unlisted_stats).alias("unlisted_ratio"),
            (depth - F.max("state")).alias("depth"),
        )
        .where("retained")
    )
    ratio = when(col("retained"), smoothed_ratio(count, backoff_prob)).otherwise(1)
    level = stage(
        ngrams.join(states.drop("total"), "context", "left").select(
            _extend_ngram_hash("context", "token").alias("key"),
            count,
            "suffix",
            (backoff_prob * ratio).alias("probability"),
            when(col("retained"), depth).otherwise(col("state")).alias("state"),
            log10(ratio / col("unlisted_ratio")).alias("gain"),
        )
    )
    # Matching a state always applies its backoff weight; a listed token's gain corrects for it.
    backoff_weights = states.selectExpr(
        "context AS key", "total AS count", "log10(unlisted_ratio) AS gain", "depth"
    )
    return level, union_by_name(
        [backoff_weights, level.select("key", count, "gain").dropna()]
    )


def _collect_frequent_ngrams(
    ngrams: DataFrame, train_tokens: int, limit: int
) -> pa.Table:
    """Collect unigrams with relative frequency above `1 / limit`, and up to `limit` longer n-grams.

    The long tail of the vocabulary is always joined, since each rare word occurs in few tasks. The
    count cutoff for longer n-grams is derived from a histogram.
    """
    is_unigram = col("known") > 0
    count_bin = floor(4 * log2("count"))
    histogram = ngrams.where(~is_unigram).groupBy(count_bin).count().collect()
    min_bin, cumulative_size = math.inf, 0
    for bin_id, bin_size in sorted(histogram, reverse=True):
        if (cumulative_size := cumulative_size + bin_size) <= limit:
            min_bin = bin_id
    is_frequent_unigram = col("count") * float(limit) > train_tokens
    is_frequent = when(is_unigram, is_frequent_unigram).otherwise(count_bin >= min_bin)
    return ngrams.where(is_frequent).select("key", *_SCORE_TERMS).toArrow()


class _Scorer:
    """Sums the score terms of each text's broadcast n-grams and lists other candidates to join."""

    def __init__(
        self, frequent_ngrams: pa.Table, bloom_filter: BloomFilter, max_order: int
    ):
        self._keys = pd.Index(frequent_ngrams["key"].to_numpy())
        self._known = bloom_filter
        self._longest = max_order
        self._terms = {term: frequent_ngrams[term].to_numpy() for term in _SCORE_TERMS}

    def score(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        tokens, sizes = _hash_tokens(chunk)
        orders = np.arange(1, self._longest + 1)
        keys = np.column_stack(
            list(islice(_iter_ngram_hashes(tokens), 1, self._longest + 1))
        ).ravel()
        # A text's two `END_TOKEN`s share a key, counted once to cover both the token and the context.
        within_text = (
            segment_positions(sizes)[:, None] >= (orders - 1).clip(1)
        ).ravel()
        candidate_indices = np.flatnonzero(within_text & self._known.may_hold(keys))
        keys = keys[candidate_indices]
        doc_indices = segment_ids(sizes)[candidate_indices // self._longest]

        lookup_rows = self._keys.get_indexer(keys)
        hits = np.flatnonzero(lookup_rows >= 0)
        misses = np.flatnonzero(lookup_rows < 0)
        term_sums = {
            term: np.bincount(
                doc_indices[hits], values[lookup_rows[hits]], len(sizes)
            ).astype(float)
            for term, values in self._terms.items()
        }
        offsets = segment_offsets(
            np.bincount(doc_indices[misses], minlength=len(sizes))
        )
        unmatched_keys = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), keys[misses]
        )
        doc_columns = {"doc_id": chunk["doc_id"], "n_tokens": sizes - 1}
        return pa.record_batch({**doc_columns, **term_sums, "others": unmatched_keys})
