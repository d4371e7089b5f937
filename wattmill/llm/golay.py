"""Fuzzy join keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Flipping one bit
gives a word that decodes to the same codeword, or to one of five others if the original word was at
distance 3. So if two words differ in at most one bit, each finds the other's nearest codeword by
probing at most six candidates.

A fingerprint is split into two 23-bit words, A and B, and two 9-bit tails. For any three differing
bits, at least one of the `KEY_PLANS` has none in its exact-match bits and at most one in each word
it decodes. Every key has at least 30 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3
WORD_BITS, CHECK_BITS = 23, 11
# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101

# Bit offsets of the two words, followed by bitmasks for the words and tails.
A, B = 0, WORD_BITS
_WORD_MASK = (1 << WORD_BITS) - 1
_BITS_A = _WORD_MASK << A
_BITS_B = _WORD_MASK << B
_TAIL_1 = 0x1FF << 46
_TAIL_2 = 0x1FF << 55
# Each plan is (exact-match bitmask, offsets of the words to decode).
KEY_PLANS = (
    # No bit errors in the tails: A or B has at most one.
    (_TAIL_1 | _TAIL_2, (A,)),
    (_TAIL_1 | _TAIL_2, (B,)),
    # One bit error in the tails, so one tail matches: A and B have one each, or one has none.
    (_TAIL_1, (A, B)),
    (_TAIL_2, (A, B)),
    (_TAIL_1 | _BITS_A, ()),
    (_TAIL_2 | _BITS_A, ()),
    (_TAIL_1 | _BITS_B, ()),
    (_TAIL_2 | _BITS_B, ()),
    # Two or more bit errors in the tails: A and B have at most one in total.
    (_BITS_A, (B,)),
    (_BITS_B, (A,)),
)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial."""
    for shift in reversed(range(WORD_BITS - CHECK_BITS)):
        words = words ^ (words >> shift + CHECK_BITS & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


class GolayKeys:
    """Generates join keys for fingerprints using Golay syndrome decoding tables."""

    def __init__(self) -> None:
        bit_masks = [1 << position for position in range(WORD_BITS)]
        error_patterns = np.array(
            [
                sum(flips)
                for weight in range(4)
                for flips in combinations(bit_masks, weight)
            ]
        )
        self._errors = error_patterns[np.argsort(_syndromes(error_patterns))]
        # The code is linear, so the XOR deltas to nearby codewords depend only on the syndrome.
        neighbour_indices = self.home(self._errors[:, None] ^ np.array([0, *bit_masks]))
        self._ways = np.zeros((len(error_patterns), 6), np.int64)
        for deltas, row in zip(self._ways, neighbour_indices.tolist()):
            unique_deltas = sorted(set(row))
            deltas[: len(unique_deltas)] = unique_deltas

    def home(self, words: np.ndarray) -> np.ndarray:
        """Return the 12-bit index of the codeword nearest to each 23-bit word."""
        return (words ^ self._errors[_syndromes(words)]) >> CHECK_BITS

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return six candidate codeword indices per word, nearest first, and a validity mask."""
        deltas = self._ways[_syndromes(words)]
        return self.home(words)[:, None] ^ deltas, (deltas > 0) | (np.arange(6) == 0)

    def keys(self, fingerprints: np.ndarray, plan_index: int) -> tuple[np.ndarray, ...]:
        """Return one plan's join keys, row indices and home-key flags for signed fingerprints.

        A fingerprint's home key is the one built from its nearest codewords. Two fingerprints
        covered by the plan each probe the other's home key. One match is enough, so keys smaller
        than a fingerprint's own home key are dropped.
        """
        exact_mask, word_shifts = KEY_PLANS[plan_index]
        keys = (fingerprints.view(np.uint64) & np.uint64(exact_mask)).view(np.int64)[
            :, None
        ]
        is_valid_key = np.ones(keys.shape, bool)
        for shift in word_shifts:
            indices, is_valid_index = self.nearby(fingerprints >> shift & _WORD_MASK)
            keys = (keys[:, :, None] | indices[:, None, :] << shift).reshape(
                len(keys), -1
            )
            is_valid_key = (
                is_valid_key[:, :, None] & is_valid_index[:, None, :]
            ).reshape(keys.shape)
        rows, columns = np.nonzero(is_valid_key & (keys >= keys[:, :1]))
        return keys[rows, columns], rows, columns == 0
