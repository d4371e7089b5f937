"""Detect licenses in documents by matching license names and text templates."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from wattmill.llm.batches import map_chunks, cache_per_worker, to_struct_array
from wattmill.llm.corpus import text_or_empty
from wattmill.llm.license_texts import TEMPLATES
from wattmill.llm.markup import WORD_PATTERN, Automaton, split_words
from wattmill.llm.words import TokenizedTexts, strings_to_bytes, bytes_to_strings

# License names that produce a label even without a template match.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
MENTION_SCORE = 0.5

# Lowercases A-Z and replaces every non-word byte with a space.
_NORMALIZATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else ord(" ")
    for byte in bytes(range(256)).lower()
)
_MATCH_TYPE = pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = """n_words long, n_base long, first_word long, last_word long, base_labels array<string>,
    labels array<string>, score double, matches array<struct<label string, start long, end long>>"""


def scan_licenses(
    text_col: Column | str,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
) -> Column:
    """Scan the full text for `phrases` and for `templates`, given as (label, markup) pairs.

    Returns a struct with these fields:

    - `n_words`: the word count.
    - `n_base`: the number of phrase matches.
    - `first_word`, `last_word`: start positions of the first and last phrase match, or null.
    - `base_labels`: sorted labels of the matched phrases.
    - `labels`: sorted labels of the matched phrases and templates.
    - `matches`: word spans of each template's leftmost-longest matches.
    - `score`: 1 if a template matches, `MENTION_SCORE` if only a phrase does, otherwise 0.

    Null text is treated as empty, so it has no words and no matches.
    """
    scanner = _LicenseScanner(templates, phrases)
    get_scanner = cache_per_worker(lambda: scanner)

    def scan_texts(texts: pa.Array) -> pa.Array:
        return get_scanner().scan(texts)

    return map_chunks(scan_texts, text_or_empty(text_col), _RESULT_SCHEMA)


class _LicenseScanner:
    """Matches licenses, using a vectorized prefilter to run automata only at likely positions."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], phrases: Mapping[str, str]
    ):
        self._automata = [(label, Automaton(template)) for label, template in templates]
        self._phrases = [
            (label, split_words(phrase)) for phrase, label in phrases.items()
        ]
        if not all(words for _, words in self._phrases):
            raise ValueError("A phrase needs at least one word.")
        vocabulary = {word for _, words in self._phrases for word in words}
        vocabulary = sorted(
            vocabulary.union(*(automaton.words for _, automaton in self._automata))
        )
        self._numbers = {word: word_id for word_id, word in enumerate(vocabulary)}
        self._vocabulary = pa.array(vocabulary, pa.string())
        # Out-of-vocabulary words have ID -1, which indexes the trailing None.
        self._spellings = np.array([*vocabulary, None], object)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = _normalize_words(texts)
        word_ids = words.places_in(self._vocabulary)
        text_indices = words.owners
        mentions = [[] for _ in range(len(texts))]
        matches = [[] for _ in range(len(texts))]
        for text_index, start, label in self._mentions(words, word_ids, text_indices):
            mentions[text_index].append((start, label))
        for text_index, start, end, label in sorted(
            set(self._matches(words, word_ids, text_indices))
        ):
            matches[text_index].append({"label": label, "start": start, "end": end})

        phrase_labels = [{label for _, label in hits} for hits in mentions]
        template_labels = [{match["label"] for match in hits} for hits in matches]
        labels_type = pa.list_(pa.string())
        return to_struct_array(
            n_words=words.sizes,
            n_base=pa.array(map(len, mentions), pa.int64()),
            first_word=pa.array(
                [min(hits)[0] if hits else None for hits in mentions], "int64"
            ),
            last_word=pa.array(
                [max(hits)[0] if hits else None for hits in mentions], "int64"
            ),
            base_labels=pa.array(map(sorted, phrase_labels), labels_type),
            labels=pa.array(
                map(sorted, map(set.union, phrase_labels, template_labels)), labels_type
            ),
            score=pa.array(map(_score, phrase_labels, template_labels), pa.float64()),
            matches=pa.array(matches, pa.list_(_MATCH_TYPE)),
        )

    def _mentions(
        self, words: TokenizedTexts, word_ids: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, int, str]]:
        for label, phrase in self._phrases:
            starts = np.flatnonzero(word_ids == self._numbers[phrase[0]])
            starts = starts[
                starts + len(phrase) <= words.offsets[text_indices[starts] + 1]
            ]
            for offset, word in enumerate(phrase[1:], 1):
                starts = starts[word_ids[starts + offset] == self._numbers[word]]
            for start, text_index in zip(
                starts.tolist(), text_indices[starts].tolist()
            ):
                yield text_index, start - int(words.offsets[text_index]), label

    def _matches(
        self, words: TokenizedTexts, word_ids: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, int, int, str]]:
        has_word = np.zeros((len(words.sizes), len(self._spellings)), bool)
        has_word[text_indices, word_ids] = True
        for label, automaton in self._automata:
            mandatory_ids = [self._numbers[word] for word in automaton.mandatory_words]
            is_start_word = np.zeros(len(self._spellings), bool)
            is_start_word[[self._numbers[word] for word in automaton.opening_words]] = (
                True
            )
            for text_index in np.flatnonzero(
                has_word[:, mandatory_ids].all(axis=1)
            ).tolist():
                text_word_ids = word_ids[
                    words.offsets[text_index] : words.offsets[text_index + 1]
                ]
                text_words = self._spellings[text_word_ids]
                last_end = 0
                for start in np.flatnonzero(is_start_word[text_word_ids]).tolist():
                    if start >= last_end and (
                        end := automaton.match_end(text_words, start)
                    ):
                        last_end = end
                        yield text_index, start, end, label


def _score(named: set[str], accepted: set[str]) -> float:
    return 1.0 if accepted else MENTION_SCORE if named else 0.0


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    data, offsets = strings_to_bytes(texts)
    return TokenizedTexts.of(
        bytes_to_strings(data.tobytes().translate(_NORMALIZATION_TABLE), offsets)
    )
