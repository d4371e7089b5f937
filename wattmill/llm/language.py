"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random bipolar vector. A trigram is encoded by binding its letter vectors:
each is rotated by its position, then they are multiplied element-wise. A text's profile is the
bundle (weighted sum) of its trigram vectors, and a language's prototype is the profile of all its
texts. The predicted language is the one whose prototype has the highest cosine similarity to the
text's profile.

Trigrams are weighted by the square root of their count so that a few common or repeated words do
not dominate. Weights are rounded to integers, which makes the sums independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattmill.llm.batches import (
    map_chunks,
    segment_ids,
    cache_per_worker,
    to_struct_array,
    iter_text_chunks,
)
from wattmill.llm.corpus import text_or_empty
from wattmill.session import stage

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000
# All letters are in the first four Unicode planes, so three code points and a text's index within
# its block can be packed into one 64-bit integer.
_LETTER_BITS = 18
_BLOCK_BITS = 7
_TRIGRAMS_PER_PRODUCT = 1024
_SPACE = ord(" ")


class HypervectorSpace:
    """Seeded letter hypervectors. Signs are stored as bits, so binding is an XOR."""

    def __init__(self, dimensions: int, seed: int):
        if dimensions < 192 or dimensions % 64:
            raise ValueError(
                "The dimensions must be a multiple of 64, and at least 192."
            )
        self.dimensions, self._seed = dimensions, seed
        code_points = np.arange(1 << _LETTER_BITS, dtype="<u4")
        self._letter_or_space = np.where(
            np.char.isalpha(code_points.view("<U1")), code_points, _SPACE
        )

    def trigrams(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return lowercase trigrams and their text indices, collapsing non-letters to one space."""
        padded = [f" {text.lower()} " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        letters = self._letter_or_space.take(code_points, mode="clip")
        text_indices = segment_ids(np.array([len(text) for text in padded]))
        keep_mask = np.ones(len(letters), bool)
        is_space = letters == _SPACE
        keep_mask[1:] = ~(
            is_space[1:] & is_space[:-1] & (text_indices[1:] == text_indices[:-1])
        )
        letters = letters[keep_mask].astype(np.int64)
        text_indices = text_indices[keep_mask]
        trigrams = (
            letters[:-2] << 2 * _LETTER_BITS
            | letters[1:-1] << _LETTER_BITS
            | letters[2:]
        )
        in_same_text = text_indices[:-2] == text_indices[2:]
        return trigrams[in_same_text], text_indices[2:][in_same_text]

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return one bit vector per trigram, where a set bit represents -1."""
        packed_vectors = np.zeros((len(trigrams), self.dimensions // 64), "<u8")
        for position in range(3):
            letters = trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
            unique_letters, inverse = np.unique(letters, return_inverse=True)
            packed_vectors ^= np.roll(
                self._letter_vectors(unique_letters), position, axis=1
            )[inverse]
        return np.unpackbits(packed_vectors.view(np.uint8), axis=1)

    def bundle(
        self,
        trigrams: np.ndarray,
        text_indices: np.ndarray,
        counts: np.ndarray,
        num_texts: int,
    ) -> np.ndarray:
        """Build a profile per text from counts of unique (trigram, text) pairs.

        The inputs must be sorted by trigram.
        """
        weights = np.rint(4 * np.sqrt(counts))
        total_weights = np.bincount(text_indices, weights, num_texts)
        # float32 is twice as fast, and exact for integers of up to 24 bits.
        dtype = np.float32 if total_weights.max(initial=0) < 1 << 24 else np.float64
        is_new = np.diff(trigrams, prepend=-1) != 0
        unique_trigrams = trigrams[is_new]
        columns = np.cumsum(is_new) - 1
        negative_sums = np.zeros((num_texts, self.dimensions), dtype)
        for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_PRODUCT):
            vectors = self.bind(unique_trigrams[start : start + _TRIGRAMS_PER_PRODUCT])
            chunk = slice(*np.searchsorted(columns, [start, start + len(vectors)]))
            weight_matrix = np.zeros((num_texts, len(vectors)), dtype)
            weight_matrix[text_indices[chunk], columns[chunk] - start] = weights[chunk]
            negative_sums += weight_matrix @ vectors.astype(dtype)
        return total_weights[:, None] - 2.0 * negative_sums

    def profiles(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield text profiles in blocks. A text with no letters gets a zero vector."""
        block_size = 1 << _BLOCK_BITS
        for start in range(0, len(texts), block_size):
            block = texts[start : start + block_size]
            trigrams, text_indices = self.trigrams(block)
            pairs, counts = np.unique(
                trigrams << _BLOCK_BITS | text_indices, return_counts=True
            )
            yield self.bundle(
                pairs >> _BLOCK_BITS, pairs & block_size - 1, counts, len(block)
            )

    def _letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        """Generate each letter's bit vector using SplitMix64 with its standard constants."""
        words_per_vector = self.dimensions // 64
        counters = (
            letters[:, None] * words_per_vector + np.arange(1, words_per_vector + 1)
        ).astype(np.uint64)
        bits = counters * np.uint64(0x9E3779B97F4A7C15) + np.uint64(self._seed)
        bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return bits ^ bits >> np.uint64(31)


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained language prototypes, sorted by language name."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int

    @classmethod
    def learn(
        cls, docs_df: DataFrame, dimensions: int = DIMENSIONS, seed: int = 0
    ) -> LanguageProfiles:
        """Train one prototype per `lang` from `text`; no other columns are read.

        Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
        Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
        """
        get_space = cache_per_worker(lambda: HypervectorSpace(dimensions, seed))

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lang, lang_batch in _split_by_language(iter_text_chunks(batches)):
                trigrams, _ = get_space().trigrams(lang_batch["text"].to_pylist())
                yield _make_amounts_batch(
                    lang, *np.unique(trigrams, return_counts=True)
                )

        def bundle_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lang, lang_batch in _split_by_language(
                batch.sort_by("key") for batch in batches
            ):
                trigrams = lang_batch["key"].to_numpy()
                counts = lang_batch["amount"].to_numpy()
                (partial_prototype,) = get_space().bundle(
                    trigrams, np.zeros_like(counts), counts, 1
                )
                yield _make_amounts_batch(
                    lang, np.arange(dimensions), partial_prototype.astype(np.int64)
                )

        schema = "lang string, key long, amount long"
        labelled_df = docs_df.select(col("lang").cast("string"), "text").dropna()
        trigram_counts_df = stage(
            _sum_amounts(labelled_df.mapInArrow(count_trigrams, schema))
        )
        if trigram_counts_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
        prototype_table = _sum_amounts(
            trigram_counts_df.mapInArrow(bundle_trigrams, schema)
        ).toArrow()
        prototype_table = prototype_table.sort_by(
            [("lang", "ascending"), ("key", "ascending")]
        )
        prototypes = (
            prototype_table["amount"].to_numpy().reshape(-1, dimensions).astype(float)
        )
        return cls(
            tuple(prototype_table["lang"].unique().to_pylist()), prototypes, seed
        )

    def identify(self, text_col: Column | str) -> Column:
        """Predict the language of the full text as a struct of `lang`, `score` and `recognised`.

        The score is the highest cosine similarity, clipped to [0, 1]; ties go to the first
        language. `recognised` is true if the score is at least three standard deviations above
        that of unrelated vectors. Null texts and texts with no letters get `UNDETERMINED` with
        score 0, as do all texts if the model has no languages.
        """
        prototypes = self.prototypes
        seed = self.seed
        dimensions = self.prototypes.shape[1]
        labels = pa.array([*self.languages, UNDETERMINED])
        get_space = cache_per_worker(lambda: HypervectorSpace(dimensions, seed))

        def identify_language(texts: pa.Array) -> pa.Array:
            blocks = [
                _cosine_similarities(block, prototypes)
                for block in get_space().profiles(texts.to_pylist())
            ]
            similarities = np.concatenate(blocks)
            score = similarities.max(axis=1).clip(0, 1)
            recognised = score >= 3 / np.sqrt(dimensions)
            return to_struct_array(
                lang=labels.take(similarities.argmax(1)),
                score=score,
                recognised=recognised,
            )

        result_schema = "lang string, score double, recognised boolean"
        return map_chunks(identify_language, text_or_empty(text_col), result_schema)


def _cosine_similarities(profiles: np.ndarray, prototypes: np.ndarray) -> np.ndarray:
    """Return cosine similarities with one column per prototype, plus a final fallback column.

    The fallback is the row maximum only when every similarity in the row is undefined.
    """
    norm_products = np.outer(
        np.linalg.norm(profiles, axis=1), np.linalg.norm(prototypes, axis=1)
    )
    defaults = np.full(norm_products.shape, -np.inf)
    similarities = np.divide(
        profiles @ prototypes.T, norm_products, out=defaults, where=norm_products > 0
    )
    return np.pad(similarities, ((0, 0), (0, 1)), constant_values=-2)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        encoded = batch["lang"].dictionary_encode()
        for code, lang in enumerate(encoded.dictionary.to_pylist()):
            yield lang, batch.filter(encoded.indices.to_numpy() == code)


def _make_amounts_batch(
    lang: str, keys: np.ndarray, amounts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"lang": pa.repeat(lang, len(keys)), "key": keys, "amount": amounts}
    )


def _sum_amounts(amounts_df: DataFrame) -> DataFrame:
    return amounts_df.groupBy("lang", "key").agg(F.sum("amount").alias("amount"))
