"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Each word starts as single characters. Adjacent pairs that form a piece go into a priority queue,
highest score first and leftmost on ties. Each merge enqueues up to two new adjacent pairs.

Texts are split into words at boundaries that no piece can span, and each distinct word is encoded
once per worker. New words in every Arrow batch are validated against the sentencepiece library,
and any mismatch fails the job. Normalisation and decoding are delegated to the library.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from wattmill.llm.batches import map_chunks, cache_per_worker, to_struct_array
from wattmill.llm.corpus import text_or_empty
from wattmill.llm.words import (
    WordEncoder,
    TokenizedTexts,
    pack_ids,
    strings_to_bytes,
    bytes_to_strings,
)

# SentencePiece's whitespace marker.
SPACE = "▁"
# A private-use character that never merges, used to delimit the words passed to the library.
_SEPARATOR = "\ue000"
_WORDS_PER_CHECK = 32


def merge_symbols(word: str, costs: Mapping[str, float]) -> list[str]:
    """Merge the characters of `word` into pieces; `costs` maps each piece to its negated score."""
    symbols = list(word)
    size = len(word)
    get_cost = costs.get
    heap = [
        (cost, start, start + 1, start + 2)
        for start, cost in enumerate(map(get_cost, map(add, word, word[1:])))
        if cost is not None
    ]
    heapify(heap)
    # Each symbol is stored at the index of its first character; entries merged into it become "".
    previous = list(range(-1, size))
    while heap:
        _, start, middle, end = heappop(heap)
        if not symbols[start] or len(symbols[middle]) != end - middle:
            continue
        merged = symbols[start] = word[start:end]
        symbols[middle], previous[end] = "", start
        if start and (cost := get_cost(symbols[previous[start]] + merged)) is not None:
            heappush(heap, (cost, previous[start], start, end))
        if end < size and (cost := get_cost(merged + symbols[end])) is not None:
            heappush(heap, (cost, start, end, end + len(symbols[end])))
    return list(filter(None, symbols))


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays using a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        self._library = sp = SentencePieceProcessor(model_proto=model)
        reserved_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        ids = [
            i
            for i in range(sp.get_piece_size())
            if not any(fn(i) for fn in reserved_checks)
        ]
        self._ids = {
            sp.id_to_piece(piece_id).replace(SPACE, " "): piece_id for piece_id in ids
        }
        self._costs = {
            piece: -sp.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(sp.is_byte, self._byte_ids)):
            raise ValueError("The vocabulary has no byte fallback.")
        # Lookup table of byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._adjoins = np.zeros((256, 256), bool)
        self._adjoins[:, 0x80:0xC0] = True
        for piece in map(str.encode, self._ids):
            self._adjoins[list(piece[:-1]), list(piece[1:])] = True
        self._encoder = WordEncoder(self._checked_ids)

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        """Encode each text as token ids, appending the model's EOS id if `add_end` is set."""
        if add_end and self._library.eos_id() < 0:
            raise ValueError("The vocabulary has no end id.")
        normalised = [
            self._library.normalize(text).replace(SPACE, " ")
            for text in texts.to_pylist()
        ]
        words = self._words(pa.array(normalised, pa.large_string()))
        return self._encoder.encode(words, [self._library.eos_id()] if add_end else [])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        id_arrays = id_lists.to_numpy(zero_copy_only=False)
        texts = [
            self._library.decode(ids.tolist()) if len(ids) else "" for ids in id_arrays
        ]
        return pa.array(texts, pa.string())

    def _words(self, texts: pa.Array) -> TokenizedTexts:
        data, text_starts = strings_to_bytes(texts)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~self._adjoins[data[:-1], data[1:]]
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        encoded = bytes_to_strings(data, starts).dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts.searchsorted(text_starts),
        )

    def _word_ids(self, word: str) -> list[int]:
        ids = []
        for piece in merge_symbols(word, self._costs):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids

    def _checked_ids(self, words: list[str]) -> list[bytes]:
        """Merge words, and compare with the library's ids for the same words between fences."""
        packed_ids = [pack_ids(self._word_ids(word)) for word in words]
        prefix = pack_ids(self._library.encode(_SEPARATOR))
        separator = pack_ids(self._word_ids(_SEPARATOR))
        for start in range(0, len(words), _WORDS_PER_CHECK):
            chunk = slice(start, start + _WORDS_PER_CHECK)
            expected = pack_ids(
                self._library.encode(_SEPARATOR.join(["", *words[chunk], ""]))
            )
            if prefix + separator.join([*packed_ids[chunk], b""]) != expected:
                raise ValueError(
                    f"Merging does not give the library's ids for {words[chunk]}."
                )
        return packed_ids


def _broadcast_codec(model_path: str) -> Callable[[], SentencePieceCodec]:
    model = Path(model_path).read_bytes()
    return cache_per_worker(lambda: SentencePieceCodec(model))


def encode(text: Column | str, model_path: str, add_end: bool = True) -> Column:
    """Encode text as token ids without truncation. Null is treated as empty text (EOS id only)."""
    get_codec = _broadcast_codec(model_path)

    def encode_pieces(texts: pa.Array) -> pa.Array:
        return get_codec().encode(texts, add_end)

    return map_chunks(encode_pieces, text_or_empty(text), "array<int>")


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode token ids to text. A null array is treated as empty, and null ids are skipped."""
    get_codec = _broadcast_codec(model_path)

    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists)

    non_null_ids = coalesce(array_compact(ids), array()).cast("array<int>")
    return map_chunks(decode_pieces, non_null_ids, "string")


def round_trip(text: Column | str, model_path: str) -> Column:
    """Return a struct of the encoded `ids` and their `decoded` text, using a single Python UDF."""
    get_codec = _broadcast_codec(model_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts, add_end=True)
        return to_struct_array(ids=ids, decoded=get_codec().decode(ids))

    return map_chunks(
        encode_and_decode, text_or_empty(text), "ids array<int>, decoded string"
    )
