"""Compile license templates into a single word-level automaton and match it against text batches.

The markup follows the SPDX matching guidelines:

- ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text, and may be nested.
- ``<<var;name="holder";words="1-12">>`` matches any 1 to 12 words.
- ``<<var;name="spelling";match="license|licence">>`` matches one of the listed alternatives.
- As an alternative, ``.+`` matches one or more words, ``.*`` zero or more, and ``.{0,20}`` up to as
  many words as could fit in 20 characters. Any other regular expression is rejected.

All other text is required. Case, punctuation and whitespace are ignored.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logflow.llm.batches import ranges, split_words, sizes_to_offsets

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE = re.compile(r'(\w+)="([^"]*)"')
_WILDCARD_PATTERN = re.compile(r"\.\{(\d+),(\d+)\}")
_REGEX_METACHAR = re.compile(r"[][(){}*+?^$\\]")
_ANY_WORD, _OTHER_WORD = -1, -2


@dataclass(frozen=True)
class Template:
    """A license template. Texts that match its ``markup`` are assigned its ``label``."""

    name: str
    label: str
    markup: str


@dataclass(frozen=True)
class _Fragment:
    """An automaton fragment: its start states, end states and maximum number of literal words."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    may_be_empty: bool = True
    fixed_words: int = 0


class Automaton:
    """A position (Glushkov) automaton: one state per template word, entered by reading it."""

    def __init__(self, templates: Sequence[Template]):
        self._symbols: dict[str, int] = {}
        self._reads: list[int] = []
        self._follows: list[set[int]] = []
        fragments, state_counts = [], []
        for template in templates:
            first_state = len(self._reads)
            fragments.append(self._compile(template))
            state_counts.append(len(self._reads) - first_state)
        self.fixed_words = np.array(
            [fragment.fixed_words for fragment in fragments], np.int64
        )
        self._template = np.repeat(np.arange(len(state_counts)), state_counts)
        self._symbol = np.array(self._reads, np.int32)
        self._accepts = np.isin(
            np.arange(sum(state_counts)), [s for f in fragments for s in f.last]
        )
        self._next = _StateLookup(self._follows)
        initial_states = [state for fragment in fragments for state in fragment.first]
        self._initial = _StateLookup(
            [
                [s for s in initial_states if self._reads[s] == symbol]
                for symbol in self._symbols.values()
            ]
        )

    def find(self, words: pa.Array, text_starts: np.ndarray) -> np.ndarray:
        """Return matches as rows of (first word, template, last word, literal words matched).

        Rows are sorted by first word and template. ``text_starts`` holds the offset of each text in
        ``words``. All partial matches advance together, one word per step. For each template and
        first word, the match with the most literal words is kept, with ties going to the shortest.
        """
        symbol_ids = pc.index_in(words, pa.array(self._symbols, words.type))
        symbols = np.append(symbol_ids.fill_null(_OTHER_WORD).to_numpy(), _OTHER_WORD)
        first_word = np.flatnonzero(symbols >= 0)
        source_idx, state = self._initial.expand(symbols[first_word])
        first_word = first_word[source_idx]
        text_end = text_starts[np.searchsorted(text_starts, first_word, "right")]
        runs = np.stack([first_word, state, text_end, np.ones_like(first_word)])
        matches = [np.zeros((4, 0), np.int64)]
        words_read = 1
        while runs.size:
            first_word, state, _, num_literals = runs[:, self._accepts[runs[1]]]
            matches.append(
                np.stack(
                    [
                        first_word,
                        self._template[state],
                        first_word + words_read - 1,
                        num_literals,
                    ]
                )
            )
            runs = self._advance(
                runs[:, runs[0] + words_read < runs[2]], symbols, words_read
            )
            words_read += 1
        return _select_best_per_group(np.concatenate(matches, axis=1)).T

    def _advance(
        self, runs: np.ndarray, symbols: np.ndarray, words_read: int
    ) -> np.ndarray:
        source_idx, state = self._next.expand(runs[1])
        expected = self._symbol[state]
        is_match = (expected == symbols[runs[0][source_idx] + words_read]) | (
            expected == _ANY_WORD
        )
        runs = runs[:, source_idx[is_match]]
        runs[1] = state[is_match]
        runs[3] += expected[is_match] != _ANY_WORD
        return _select_best_per_group(runs)

    def _compile(self, template: Template) -> _Fragment:
        parts = iter(enumerate(_TAG.split(template.markup)))
        try:
            fragment = self._sequence(parts, nested=False)
            if fragment.may_be_empty or any(
                self._reads[s] == _ANY_WORD for s in fragment.first
            ):
                raise ValueError(
                    "it must have mandatory wording, and begin with fixed wording"
                )
        except ValueError as error:
            raise ValueError(f"template {template.name}: {error}") from error
        return fragment

    def _sequence(self, parts: Iterator[tuple[int, str]], nested: bool) -> _Fragment:
        fragment = _Fragment()
        for index, part in parts:
            if index % 2 == 0:
                next_fragment = self._wording(part)
            elif part == "beginOptional":
                next_fragment = _union_fragments(
                    [self._sequence(parts, nested=True), _Fragment()]
                )
            elif part == "endOptional" and nested:
                return fragment
            elif part.startswith("var;"):
                next_fragment = self._variable(dict(_ATTRIBUTE.findall(part)))
            else:
                raise ValueError(f"unexpected <<{part}>>")
            fragment = self._then(fragment, next_fragment)
        if nested:
            raise ValueError("an optional region does not end")
        return fragment

    def _variable(self, attributes: dict[str, str]) -> _Fragment:
        if "match" in attributes:
            return _union_fragments(
                [self._choice(choice) for choice in attributes["match"].split("|")]
            )
        min_words, max_words = map(int, attributes.get("words", "").split("-"))
        return self._any_words(min_words, max_words)

    def _choice(self, pattern: str) -> _Fragment:
        if pattern in (".+", ".*"):
            wildcard = self._state(_ANY_WORD)
            one_or_more = self._then(wildcard, wildcard)
            return (
                one_or_more
                if pattern == ".+"
                else _union_fragments([one_or_more, _Fragment()])
            )
        if bounds := _WILDCARD_PATTERN.fullmatch(pattern):
            return self._any_words(min(int(bounds[1]), 1), (int(bounds[2]) + 1) // 2)
        if _REGEX_METACHAR.search(pattern):
            raise ValueError(f"the pattern {pattern!r} is not supported")
        return self._wording(pattern)

    def _any_words(self, min_words: int, max_words: int) -> _Fragment:
        fragment = _Fragment()
        for position in reversed(range(max_words)):
            fragment = self._then(self._state(_ANY_WORD), fragment)
            if position >= min_words:
                fragment = _union_fragments([fragment, _Fragment()])
        return fragment

    def _wording(self, text: str) -> _Fragment:
        fragment = _Fragment()
        for word in split_words(pa.array([text]), SEPARATORS)[0].to_pylist():
            symbol = self._symbols.setdefault(word, len(self._symbols))
            fragment = self._then(fragment, self._state(symbol))
        return fragment

    def _state(self, symbol: int) -> _Fragment:
        state = frozenset([len(self._reads)])
        self._reads.append(symbol)
        self._follows.append(set())
        return _Fragment(state, state, False, int(symbol != _ANY_WORD))

    def _then(self, a: _Fragment, b: _Fragment) -> _Fragment:
        for state in a.last:
            self._follows[state] |= b.first
        return _Fragment(
            a.first | b.first if a.may_be_empty else a.first,
            a.last | b.last if b.may_be_empty else b.last,
            a.may_be_empty and b.may_be_empty,
            a.fixed_words + b.fixed_words,
        )


class _StateLookup:
    """Maps integer keys to lists of states."""

    def __init__(self, state_lists: Sequence):
        self._sizes = np.array([len(states) for states in state_lists], np.int64)
        self._starts = sizes_to_offsets(self._sizes)
        self._states = np.array(
            [state for states in state_lists for state in states], np.int64
        )

    def expand(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of (index into ``keys``, state) for every state of every key."""
        sizes = self._sizes[keys]
        states = self._states[ranges(self._starts[keys], sizes)]
        return np.repeat(np.arange(len(keys)), sizes), states


def _union_fragments(fragments: Sequence[_Fragment]) -> _Fragment:
    return _Fragment(
        frozenset().union(*(fragment.first for fragment in fragments)),
        frozenset().union(*(fragment.last for fragment in fragments)),
        any(fragment.may_be_empty for fragment in fragments),
        max(fragment.fixed_words for fragment in fragments),
    )


def _select_best_per_group(columns: np.ndarray) -> np.ndarray:
    """Deduplicate columns on rows 0 and 1, preferring the largest row 3, then smallest row 2."""
    columns = columns[:, np.lexsort((columns[2], -columns[3], columns[1], columns[0]))]
    return columns[:, np.diff(columns[:2], axis=1, prepend=-1).any(axis=0)]
