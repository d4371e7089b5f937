"""Vectorized word splitting and encoding, using flat arrays to avoid per-word Python overhead."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmill.llm.batches import segment_offsets, segment_ids

WHITE_SPACE = " \t\n\v\f\r"
CACHE_BYTES = 96 * 1024 * 1024
# Python memory overhead of a dict entry, a string and a bytes object, excluding their contents.
_ENTRY_BYTES = 150
_WORDS_PER_CALL = 4096


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, where text `i` is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        """Build from one list of words per text, dropping empty strings."""
        words, offsets = flatten_non_empty(word_lists)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return segment_ids(self.sizes)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in `vocabulary`, or -1 if it is not found."""
        return (
            pc.index_in(self.distinct, vocabulary).fill_null(-1).to_numpy()[self.codes]
        )


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten string lists and return the non-empty strings with their list offsets."""
    strings = lists.flatten().cast(pa.string())
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    offsets = segment_offsets(pc.list_value_length(lists).to_numpy())
    if is_non_empty.all():
        return strings, offsets
    return strings.filter(is_non_empty), segment_offsets(is_non_empty)[offsets]


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous byte view of the strings and their offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Return a string array view of `data` split at `offsets`; inverse of `strings_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack IDs as 32-bit integers, which use a fraction of the memory of a list."""
    return array("i", ids).tobytes()


class WordEncoder:
    """Encodes words as token IDs, caching packed IDs and calling `tokenize` only on cache misses."""

    def __init__(
        self,
        tokenize: Callable[[list[str]], list[bytes]],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._tokenize = tokenize
        self._cache_bytes = cache_bytes
        self._packed_ids: dict[str, bytes] = {}
        self._used_bytes = 0

    def encode(self, texts: TokenizedTexts, suffix_ids: Sequence[int]) -> pa.ListArray:
        """Return the token IDs of each text, followed by `suffix_ids`."""
        distinct_words = texts.distinct.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in distinct_words if word not in self._packed_ids])
        lookup_table = [
            *map(self._packed_ids.__getitem__, distinct_words),
            pack_ids(suffix_ids),
        ]
        self._make_room()

        codes_with_suffixes = np.insert(
            texts.codes, texts.offsets[1:], len(distinct_words)
        )
        data, byte_offsets = strings_to_bytes(
            pa.array(lookup_table, pa.large_binary()).take(codes_with_suffixes)
        )
        offsets = byte_offsets[segment_offsets(texts.sizes + 1)] // 4
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), data.view(np.int32)
        )

    def _learn(self, words: list[str]) -> None:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            packed = self._tokenize(batch)
            self._packed_ids.update(zip(batch, packed, strict=True))
            self._used_bytes += _ENTRY_BYTES * len(batch) + sum(
                map(len, [*batch, *packed])
            )

    def _make_room(self) -> None:
        """Evict the newest entries on cache overflow, as words first seen later tend to be rarer."""
        if self._used_bytes > self._cache_bytes:
            while self._used_bytes > 0.75 * self._cache_bytes:
                word, packed = self._packed_ids.popitem()
                self._used_bytes -= _ENTRY_BYTES + len(word) + len(packed)
