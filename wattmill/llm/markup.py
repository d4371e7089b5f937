"""Compile text templates with optional and replaceable regions into word-level automata.

Templates use the SPDX License List markup:

- `<<beginOptional>> ... <<endOptional>>` marks an optional region, and may be nested;
- `<<var;name="...";match="a|b c">>` matches one of the listed alternatives;
- any other `match` pattern, such as `.+`, matches up to `MAX_REPLACED_WORDS` arbitrary words.

All other words are mandatory. Case, punctuation and line breaks are ignored.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

# Long enough for a list of copyright holders, but too short to match an extra license clause.
MAX_REPLACED_WORDS = 24
# Words are runs of digits, ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))


class _Region(NamedTuple):
    """A compiled template fragment: bitmasks of its first and last states, and mandatory words."""

    first: int = 0
    last: int = 0
    skippable: bool = True
    mandatory: frozenset[str] = frozenset()


class Automaton:
    """A template's Glushkov position automaton, with one state per word and state sets as bitmasks.

    A replaceable region at the very start or end of a match is treated as empty.
    """

    def __init__(self, template: str):
        self._successors: list[int] = []
        self._readers: dict[str, int] = defaultdict(int)
        self._wildcards = 0
        root = self._region(
            iter(re.split(r"<<(.*?)>>", template, flags=re.DOTALL)), nested=False
        )
        if root.skippable:
            raise ValueError("A template needs some mandatory wording.")
        self._first, self._last = root.first, root.last
        self.mandatory_words = root.mandatory
        self.opening_words = {
            word
            for word, state_mask in self._readers.items()
            if state_mask & root.first
        }
        self.words = set(self._readers)

    def match_end(self, words: Sequence[str | None], start: int) -> int | None:
        """Return the exclusive end index of the longest match beginning at `start`, or None."""
        next_states = self._first
        wildcard_states = 0
        end = None
        for position in range(start, len(words)):
            literal_states = next_states & self._readers.get(words[position], 0)
            if literal_states & self._last:
                end = position + 1
            active_states = literal_states | next_states & wildcard_states
            next_states = 0
            wildcard_states = self._wildcards
            for state in _iter_states(active_states):
                next_states |= self._successors[state]
            if not next_states:
                break
        return end

    def _region(self, parts: Iterator[str], nested: bool) -> _Region:
        """Compile alternating literal text and tags until the template or optional region ends."""
        region = _Region()
        for text in parts:
            region = self._then(region, self._wording(text))
            tag = next(parts, None)
            if tag is None or tag == "endOptional":
                if nested != (tag is not None):
                    raise ValueError(
                        "The optional regions of the template are not balanced."
                    )
                break
            if tag.partition(";")[0] == "beginOptional":
                inner = self._region(parts, nested=True)
                region = self._then(region, _Region(inner.first, inner.last))
            elif var_match := re.fullmatch(r'var;.*\bmatch="(.*)"', tag, re.DOTALL):
                region = self._then(region, self._replaceable(var_match[1]))
            else:
                raise ValueError(f"Unknown markup: <<{tag}>>")
        return region

    def _replaceable(self, pattern: str) -> _Region:
        if re.search(r"[*+?\\\[({]", pattern):
            return self._gap()
        choices = [self._wording(choice) for choice in pattern.split("|")]
        return _Region(
            sum(choice.first for choice in choices),
            sum(choice.last for choice in choices),
            any(choice.skippable for choice in choices),
            frozenset.intersection(*(choice.mandatory for choice in choices)),
        )

    def _gap(self) -> _Region:
        states = [self._new_state() for _ in range(MAX_REPLACED_WORDS)]
        for state, next_state in zip(states, states[1:]):
            self._connect(state, next_state)
        self._wildcards |= sum(states)
        return _Region(states[0], sum(states))

    def _wording(self, text: str) -> _Region:
        return reduce(self._then, map(self._word, split_words(text)), _Region())

    def _word(self, word: str) -> _Region:
        state = self._new_state()
        self._readers[word] |= state
        return _Region(state, state, False, frozenset([word]))

    def _then(self, left: _Region, right: _Region) -> _Region:
        self._connect(left.last, right.first)
        return _Region(
            left.first | (right.first if left.skippable else 0),
            right.last | (left.last if right.skippable else 0),
            left.skippable and right.skippable,
            left.mandatory | right.mandatory,
        )

    def _new_state(self) -> int:
        self._successors.append(0)
        return 1 << len(self._successors) - 1

    def _connect(self, sources: int, targets: int) -> None:
        for state in _iter_states(sources):
            self._successors[state] |= targets


def _iter_states(state_mask: int) -> Iterator[int]:
    while state_mask:
        state = state_mask.bit_length() - 1
        yield state
        state_mask ^= 1 << state
