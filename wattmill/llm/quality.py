"""Document quality filtering: two heuristic rules, then boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, pmod, xxhash64

from wattmill.llm.batches import map_chunks, to_struct_array, segment_sums
from wattmill.llm.boosting import BoostingSettings, Forest, fit_forest
from wattmill.llm.corpus import select_id_and_text, text_or_empty
from wattmill.llm.words import TokenizedTexts, strings_to_bytes
from wattmill.session import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
MAX_TRAINING_ROWS = 50_000

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "top_word_count",
    "n_upper_words",
    "n_short_words",
    "n_sentence_ends",
    "n_exclamations",
    "n_digits",
)
# Each feature is (numerator, denominator, monotonic constraint). The constraint is -1 if a higher
# value can only lower the score, 1 if it can only raise it, and 0 if unconstrained.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_symbols", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("top_word_count", "n_words", -1),
    ("n_upper_words", "n_words", -1),
    ("n_short_words", "n_words", 0),
    ("n_sentence_ends", "n_words", 0),
    ("n_exclamations", "n_words", -1),
    ("n_digits", "word_chars", -1),
)
_STATISTICS_TYPE = ", ".join(f"{name} long" for name in STATISTICS)
# Multiplier for the n-gram hash. Any large odd number distributes the hashes well.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of `STATISTICS` for the full text; all are zero for null or empty text.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` counts
    occurrences of `SYMBOLS`, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words covered by repeated n-grams of `REPEAT_WINDOW` words.
    """

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return to_struct_array(**_compute_statistics(texts))

    return map_chunks(compute_batch_statistics, text_or_empty(text), _STATISTICS_TYPE)


@dataclass(frozen=True)
class QualityModel:
    """Boosted-tree classifier that predicts document quality from `FEATURES`."""

    forest: Forest

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        settings: BoostingSettings = BoostingSettings(),
    ) -> QualityModel:
        """Fit on at most `max_training_rows` labelled documents, sampled by a hash of `doc_id`.

        `labels` has columns `doc_id` and `quality` (1 for good, 0 for bad). Null ids and labels are
        ignored, and conflicting labels resolve to the lowest. With no labels, the classifier
        accepts every document.
        """
        text_df = select_id_and_text(docs)
        labels_df = (
            labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
        )
        labels_df = stage(labels_df.join(text_df, "doc_id", "left_semi"))
        # Downsample first to keep the sort small regardless of the number of labels and tasks.
        modulus = max(1, labels_df.count() // (2 * max_training_rows))
        id_hash = xxhash64("doc_id")
        sampled_df = (
            labels_df.filter(pmod(id_hash, modulus) == 0)
            .orderBy(id_hash)
            .limit(max_training_rows)
        )
        stats_df = text_df.join(broadcast(sampled_df), "doc_id").select(
            id_hash.alias("lot"), "good", text_statistics("text").alias("statistics")
        )
        # Reapply the limit, since duplicate ids can fan out in the join.
        sample = (
            stats_df.orderBy("lot", "statistics")
            .limit(max_training_rows)
            .toArrow()
            .flatten()
        )
        features = _build_features(
            {name: sample[f"statistics.{name}"].to_numpy() for name in STATISTICS}
        )
        constraints = [constraint for *_, constraint in FEATURES]
        return cls(
            fit_forest(features, sample["good"].to_numpy(), constraints, settings)
        )

    def judge(self, text: Column | str, min_score: float = 0.5) -> Column:
        """Return a struct of `STATISTICS`, `base_failed`, `score` and `kept` for the full text.

        A text fails the base rules if it has fewer than `MIN_WORDS` words (including null and empty
        text), or if over `MAX_REPEAT_PERCENT` percent of its words are in repeated n-grams.
        Otherwise it is kept if its `score`, the predicted probability that it is good, is at least
        `min_score`.
        """
        forest = self.forest

        def score_texts(texts: pa.Array) -> pa.Array:
            stats = _compute_statistics(texts)
            is_repetitive = (
                100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
            )
            base_failed = (stats["n_words"] < MIN_WORDS) | is_repetitive
            score = forest.probability(_build_features(stats))
            is_accepted = ~base_failed & (score >= min_score)
            return to_struct_array(
                **stats, base_failed=base_failed, score=score, kept=is_accepted
            )

        schema = f"{_STATISTICS_TYPE}, base_failed boolean, score double, kept boolean"
        return map_chunks(score_texts, text_or_empty(text), schema)


def _build_features(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    columns = [
        statistics[name] / (statistics[divisor].clip(1) if divisor else 1)
        for name, divisor, _ in FEATURES
    ]
    return np.column_stack(columns)


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    word_bytes, byte_offsets = strings_to_bytes(words.distinct)
    lengths = pc.utf8_length(words.distinct).to_numpy()

    def sum_by_text(word_values: np.ndarray | pa.Array) -> np.ndarray:
        return segment_sums(np.asarray(word_values)[words.codes], words.offsets)

    def count_chars(characters: bytes) -> np.ndarray:
        return sum_by_text(
            segment_sums(np.isin(word_bytes, list(characters)), byte_offsets)
        )

    _, word_counts, word_offsets = _count_word_frequencies(words)
    top_counts = np.zeros(len(texts), np.int64)
    has_words = words.sizes > 0
    top_counts[has_words] = np.maximum.reduceat(
        word_counts, word_offsets[:-1][has_words]
    )
    line_codes, line_counts, line_offsets = _count_word_frequencies(lines)
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    )[line_codes]
    return {
        "n_words": words.sizes,
        "word_chars": sum_by_text(lengths),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": segment_sums((line_counts - 1) * non_blank, line_offsets),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": segment_sums(line_counts * non_blank, line_offsets),
        "n_distinct_words": np.diff(word_offsets),
        "top_word_count": top_counts,
        "n_upper_words": sum_by_text(
            np.asarray(pc.utf8_is_upper(words.distinct)) & (lengths > 1)
        ),
        "n_short_words": sum_by_text(
            np.asarray(pc.utf8_is_alpha(words.distinct)) & (lengths <= 3)
        ),
        "n_sentence_ends": sum_by_text(pc.ends_with(words.distinct, ".")),
        "n_exclamations": count_chars(b"!"),
        "n_digits": count_chars(b"0123456789"),
    }


def _count_word_frequencies(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct word codes, their counts, and the per-text offsets."""
    vocab_size = max(len(words.distinct), 1)
    keys, counts = np.unique(
        words.owners * vocab_size + words.codes, return_counts=True
    )
    return (
        keys % vocab_size,
        counts,
        np.searchsorted(keys, np.arange(len(words.offsets)) * vocab_size),
    )


def _count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    """Count words in repeated n-grams per text. Hash matches are verified word by word."""
    text_ids = words.owners
    codes = words.codes.astype(np.uint64)
    num_ngrams = max(len(codes) - REPEAT_WINDOW + 1, 0)
    hashes = text_ids[:num_ngrams].astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        hashes = hashes * _HASH_FACTOR + codes[offset : offset + num_ngrams]
    starts = np.flatnonzero(text_ids[:num_ngrams] == text_ids[REPEAT_WINDOW - 1 :])
    starts = starts[_is_repeated(_factorize(hashes[starts]))]

    group_ids = text_ids[starts]
    for offset in range(REPEAT_WINDOW):
        group_ids = _factorize(
            group_ids * len(words.distinct) + words.codes[starts + offset]
        )
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[_is_repeated(group_ids), None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_covered, words.offsets)


def _factorize(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _is_repeated(group_ids: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids)[group_ids] > 1
