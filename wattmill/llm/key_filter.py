"""A size-bounded Bloom filter that lets tasks skip unmatched keys before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

# 32 MB. Above about 16 million keys, false positives increase, but false negatives never occur.
MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 4
# A key's lowest 24 bits select four bits within a word; the remaining bits select the word.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter that sets four bits per 64-bit hash."""

    words: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame, max_words: int = MAX_WORDS) -> BloomFilter:
        """Build a filter from the `key` column of a materialized DataFrame."""
        num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, max_words)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(key >> {shift} & 63))" for shift in _BIT_SHIFTS
        )
        word_index = (shiftrightunsigned("key", _WORD_SHIFT) % num_words).alias("place")
        word_masks = (
            keys_df.groupBy(word_index)
            .agg(bit_or(expr(mask_expr)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask: true if a key may be present, false if it is definitely absent."""
        words = self.words[
            (keys.view(np.uint64) >> _WORD_SHIFT).view(np.int64) % len(self.words)
        ]
        all_bits_set = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= words >> (keys >> shift & 63)
        return all_bits_set.astype(bool)
