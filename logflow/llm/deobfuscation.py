"""Text deobfuscation with a noisy-channel model.

The channel models four kinds of obfuscation: leetspeak (``1d10t``), letter spacing
(``i. d. i. o. t``), word splitting (``id iot``) and letter repetition (``idiooot``). Each character
and each gap between words has a few candidate outputs, each with a channel cost. The candidates
form a lattice, and the Viterbi algorithm finds the lowest-cost path under the channel costs and a
character language model. No path is pruned, regardless of text length.

A word is a run of letters and leetspeak symbols. A gap of any length and content may be removed if
it is *spaced* (within three consecutive single-character words, at least one of them a letter) or
*broken* (inside a watched word). A word is ambiguous if it is adjacent to such a gap, mixes letters
with leetspeak symbols, mixes Latin letters with homoglyphs, has a tripled letter or a doubled
letter not seen in any known word, or consists of three or more symbols including ``$`` or ``@``.
All other text has a single candidate and, because the model's context resets at every word, cannot
affect the rest of the path.
"""

import math
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logflow.llm.batches import to_byte_buffers, sizes_to_offsets

NGRAM_ORDER = 5
NGRAM_COUNTS_SCHEMA = pa.schema({"gram": pa.string(), "times": pa.int64()})

# Map leetspeak digits and symbols, and Cyrillic homoglyphs, to the letters they commonly replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
    "€": "e",
}
HOMOGLYPHS = {
    "а": "a",
    "с": "c",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "ѕ": "s",
    "х": "x",
    "у": "y",
}
# Leetspeak symbols that can also be letter separators, and those that can be trailing punctuation.
SPACERS = "*|+"
TRAILING_SYMBOLS = "!*|+€"

# Costs are negative natural logarithms of the channel probabilities.
_SUBSTITUTION_COST = 1.0
_SPACER_COST = 0.2
# Spaced-out text rarely uses the same separator between words as between letters.
_SPACED_WORD_END_COST = 3.0
_REPETITION_COST = 0.7
_DOUBLING_COST = 3.0
_SYMBOL_COST = 7.0
_BREAK_COST = 5.0
# Per-worker limit for each of the transition and decoded-word caches. Long words are not cached.
_CACHE_SIZE = 100_000
_MAX_CACHED_WORD_LENGTH = 40

# The (output, channel cost) candidates for one character or gap.
Candidates = list[tuple[str, float]]

_SUBSTITUTIONS = LEETSPEAK | HOMOGLYPHS
_INVISIBLE_CHARS = re.compile(r"[\u00ad\u200b-\u200f\u2060\ufeff]")
_UNICODE_PUNCTUATION = re.compile(r"[\u0080-\u00bf\u2000-\u206f\u20ac\u3000-\u303f]")
_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))

_LETTER, _LATIN, _STAND_IN, _LOOK_ALIKE, _DIGIT, _LETTER_SIGN, _REPEAT = (
    1 << n for n in range(7)
)
# Unicode has no letters beyond its first four planes.
_CHAR_CLASSES = np.array(
    [chr(code).isalpha() * _LETTER for code in range(4 << 16)], np.uint8
)
for _kind, _characters in (
    (_LATIN, "abcdefghijklmnopqrstuvwxyz"),
    (_STAND_IN, LEETSPEAK),
    (_LOOK_ALIKE, HOMOGLYPHS),
    (_DIGIT, "0123456789"),
    (_LETTER_SIGN, "$@"),
):
    _CHAR_CLASSES[list(map(ord, _characters))] |= _kind

# Gap types, and the (keep, remove) costs of the removable ones.
_FIRM, _BROKEN, _SPACED = range(3)
_GAP_COSTS = {
    _BROKEN: (0.0, _BREAK_COST),
    _SPACED: (_SPACED_WORD_END_COST, _SPACER_COST),
}


class CharacterModel:
    """Character n-gram model of space-padded words, with Witten-Bell interpolation.

    Every worker holds all n-grams, so they are packed into a trie of at most 20 bytes per node.
    Nodes are ordered by length and then by text, which keeps each node's children contiguous.
    """

    def __init__(self, counts: Mapping[str, int] | pa.Table):
        """Build the model from ``word_ngrams`` counts. Tables use ``NGRAM_COUNTS_SCHEMA``."""
        if isinstance(counts, Mapping):
            counts = pa.table(
                [list(counts), list(counts.values())], schema=NGRAM_COUNTS_SCHEMA
            )
        prefixes = pa.array([""])
        characters = [" "]
        node_counts = [[0]]
        child_counts = []
        for ngrams, ngram_counts in _count_suffixes(counts):
            parents = pc.index_in(
                pc.utf8_slice_codeunits(ngrams, 0, -1), prefixes
            ).to_numpy()
            child_counts.append(np.bincount(parents, minlength=len(prefixes)))
            length = len(child_counts)
            joined = to_byte_buffers(ngrams)[0].tobytes().decode()
            characters.append(joined[length - 1 :: length])
            node_counts.append(ngram_counts)
            prefixes = ngrams
            if length == 4:
                fourgrams = _codes(joined).reshape(-1, 4)
        self._characters = "".join(characters)
        self._first_child = array(
            "q", (sizes_to_offsets(np.concatenate(child_counts)) + 1).tobytes()
        )
        self._times_before = array(
            "q", sizes_to_offsets(np.concatenate(node_counts)).tobytes()
        )
        before, letter, _, after = fourgrams[fourgrams[:, 1] == fourgrams[:, 2]].T
        self._doubles = np.unique(
            np.append(_pack_doubling_keys(before, letter, after), -1)
        )

    def has_seen_doubled(
        self, before: np.ndarray, letter: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        """Return whether each letter was seen doubled between ``before`` and ``after``."""
        keys = _pack_doubling_keys(before, letter, after)
        return self._doubles[np.searchsorted(self._doubles, keys, "right") - 1] == keys

    def known_end(self, context: str) -> str:
        """Return the longest known suffix of ``context``. Earlier characters do not affect costs."""
        while context and not self._children(context):
            context = context[1:]
        return context

    def cost(self, context: str, character: str) -> float:
        """Return the negative log probability of ``character`` given ``context``."""
        probability = 1 / max(len(self._children("")) + 1, 27)
        cum_counts = self._times_before
        for start in range(len(context), -1, -1):
            if not (nodes := self._children(context[start:])):
                break
            node = self._characters.find(character, nodes.start, nodes.stop)
            count = cum_counts[node + 1] - cum_counts[node] if node >= 0 else 0
            total = cum_counts[nodes.stop] - cum_counts[nodes.start]
            num_distinct = len(nodes)
            probability = (count + num_distinct * probability) / (total + num_distinct)
        return -math.log(probability)

    def _children(self, context: str) -> range:
        """Return the trie nodes of the characters observed after ``context``."""
        if len(context) >= NGRAM_ORDER:
            return range(0)
        node, first_child = 0, self._first_child
        for character in context:
            node = self._characters.find(
                character, first_child[node], first_child[node + 1]
            )
            if node < 0:
                return range(0)
        return range(first_child[node], first_child[node + 1])


def word_ngrams(word: str) -> Iterator[str]:
    """Yield the n-gram ending at each character of a space-padded word, after the leading space."""
    padded = f" {word} "
    return (
        padded[max(end - NGRAM_ORDER, 0) : end] for end in range(2, len(padded) + 1)
    )


def fold(text: str) -> str:
    """Remove invisible characters, apply NFKC normalization and convert to lowercase."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", _INVISIBLE_CHARS.sub("", text))
    return text.lower()


def replace_non_letters(text: str) -> str:
    """Replace digits and punctuation with spaces."""
    if not text.isascii():
        text = _UNICODE_PUNCTUATION.sub(" ", text)
    return text.encode().translate(_NON_LETTERS_TO_SPACES).decode()


@dataclass
class Deobfuscator:
    """Decodes obfuscated text using a character language model.

    The ``watched`` words are recognized even when split by gaps. An entry with a trailing space
    must end at a word boundary; all other entries match as prefixes.
    """

    model: CharacterModel
    watched: tuple[str, ...] = ()
    _decoded: dict[str, str] = field(default_factory=dict, init=False)
    _steps: dict[tuple[str, str], tuple[str, float]] = field(
        default_factory=dict, init=False
    )

    def restore(self, text: str) -> str:
        """Normalize the text with ``fold`` and restore its obfuscated words."""
        text = fold(text)
        starts, ends, is_ambiguous, gaps = self._layout(text)
        # Words separated only by removable gaps are decoded together.
        first_words = np.flatnonzero(is_ambiguous & (gaps[:-1] == _FIRM)).tolist()
        last_words = np.flatnonzero(is_ambiguous & (gaps[1:] == _FIRM)).tolist()
        parts, offset = [], 0
        for first, last in zip(first_words, last_words):
            parts.append(text[offset : starts[first]])
            offset, span = ends[last], slice(first, last + 1)
            if first == last:
                parts.append(self._word(text[starts[first] : offset]))
            else:
                parts.append(
                    self.decode(
                        _build_lattice(text, starts[span], ends[span], gaps[span])
                    )
                )
        return "".join([*parts, text[offset:]])

    def decode(self, lattice: Iterable[Candidates]) -> str:
        """Return the Viterbi path's text. Each state is the model context in the current word."""
        paths = {" ": (0.0, None)}
        for candidates in lattice:
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for output, channel_cost in candidates:
                    state, model_cost = self._step(context, output[:1])
                    total = cost + channel_cost + model_cost
                    if state not in next_paths or total < next_paths[state][0]:
                        next_paths[state] = total, (output, backpointer)
            paths = next_paths
        _, backpointer = paths[
            min(paths, key=lambda state: paths[state][0] + self._step(state, " ")[1])
        ]
        outputs = []
        while backpointer:
            output, backpointer = backpointer
            outputs.append(output)
        return "".join(reversed(outputs))

    def _step(self, context: str, output: str) -> tuple[str, float]:
        if (transition := self._steps.get((context, output))) is None:
            transition = self._transition(context, output)
            if len(self._steps) < _CACHE_SIZE:
                self._steps[context, output] = transition
        return transition

    def _transition(self, context: str, output: str) -> tuple[str, float]:
        if output.isalpha():
            return self.model.known_end(context + output), self.model.cost(
                context, output
            )
        if not output or context == " ":
            return context, 0.0
        return " ", self.model.cost(context, " ")

    def _word(self, word: str) -> str:
        if (decoded := self._decoded.get(word)) is None:
            decoded = self.decode(_word_candidates(word))
            if (
                len(self._decoded) < _CACHE_SIZE
                and len(word) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._decoded[word] = decoded
        return decoded

    def _layout(
        self, text: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return word start and end offsets, an ambiguity mask and the surrounding gap types."""
        codes = _codes(f" {text}  ")
        char_flags = _CHAR_CLASSES.take(codes, mode="clip")
        in_word = char_flags > 0
        is_letter = (char_flags & _LETTER).view(bool)
        starts, ends = np.flatnonzero(in_word[:-1] != in_word[1:]).reshape(-1, 2).T
        doubles = np.flatnonzero(is_letter[:-1] & (codes[:-1] == codes[1:]))
        before, after = (
            np.where(is_letter[i], codes[i], ord(" "))
            for i in (doubles - 1, doubles + 2)
        )
        is_unusual = (after == codes[doubles]) | ~self.model.has_seen_doubled(
            before, codes[doubles], after
        )
        char_flags[doubles[is_unusual]] |= _REPEAT
        word_flags = np.bitwise_or.reduceat(char_flags, starts)

        def has_flags(mask: int) -> np.ndarray:
            return word_flags & mask == mask

        gaps = np.full(len(starts) + 1, _FIRM, np.uint8)
        for first, last in self._broken_words(codes[in_word], ends - starts):
            gaps[first + 1 : last + 1] = _BROKEN
        is_exclamation = (codes[starts + 2] == ord("!")) & (codes[ends] == ord("!"))
        is_single = (ends - starts == 1) | is_exclamation
        has_letter = has_flags(_LETTER)
        triples = np.flatnonzero(is_single[:-2] & is_single[1:-1] & is_single[2:])
        triples = triples[
            has_letter[triples] | has_letter[triples + 1] | has_letter[triples + 2]
        ]
        gaps[triples + 1] = gaps[triples + 2] = _SPACED
        is_symbolic = has_flags(_LETTER_SIGN) & ~has_flags(_DIGIT) & (ends - starts > 2)
        is_ambiguous = (
            has_flags(_LETTER | _STAND_IN)
            | has_flags(_LATIN | _LOOK_ALIKE)
            | has_flags(_REPEAT)
            | is_symbolic
        )
        return (
            starts,
            ends,
            is_ambiguous | (gaps[:-1] != _FIRM) | (gaps[1:] != _FIRM),
            gaps,
        )

    def _broken_words(
        self, codes: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the first and last word index of each ``watched`` match. ``codes`` omits gaps."""
        if not self.watched:
            return
        offsets = sizes_to_offsets(lengths)
        for last, pattern in self._watcher.iter(codes.tobytes().decode("utf-32-le")):
            start = last + 1 - len(pattern.strip())
            first, end = offsets.searchsorted([start, last + 1])
            if offsets[first] == start and (
                offsets[end] == last + 1 or pattern[-1] != " "
            ):
                yield first, end - 1

    @cached_property
    def _watcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        # Add a prefix pattern last so it overwrites the whole-word pattern that it subsumes.
        for pattern in sorted(self.watched, reverse=True):
            automaton.add_word(pattern.strip(), pattern)
        automaton.make_automaton()
        return automaton


def _count_suffixes(counts: pa.Table) -> list[tuple[pa.Array, np.ndarray]]:
    """Return the sorted n-gram suffixes and their counts for each length, starting at 1."""
    counts = counts.cast(NGRAM_COUNTS_SCHEMA)
    lengths = pc.utf8_length(counts["gram"])
    suffixes = NGRAM_COUNTS_SCHEMA.empty_table()
    levels = []
    for length in range(NGRAM_ORDER, 0, -1):
        level = pa.concat_tables(
            [counts.filter(pc.equal(lengths, length)), suffixes]
        ).sort_by("gram")
        runs = pc.run_end_encode(level["gram"].combine_chunks())
        cum_counts = sizes_to_offsets(level["times"].to_numpy())[
            runs.run_ends.to_numpy()
        ]
        ngrams = runs.values
        ngram_counts = np.diff(cum_counts, prepend=0)
        levels.append((ngrams, ngram_counts))
        suffixes = pa.table(
            [pc.utf8_slice_codeunits(ngrams, 1, NGRAM_ORDER), ngram_counts],
            schema=NGRAM_COUNTS_SCHEMA,
        )
    return levels[::-1]


def _build_lattice(
    text: str, starts: np.ndarray, ends: np.ndarray, gaps: np.ndarray
) -> Iterator[Candidates]:
    """Yield the candidates for consecutive words and the gaps between them."""
    for i, (start, end, gap) in enumerate(
        zip(starts.tolist(), ends.tolist(), gaps.tolist())
    ):
        if i:
            yield list(zip((text[ends[i - 1] : start], ""), _GAP_COSTS[gap]))
        yield from _word_candidates(text[start:end])


def _word_candidates(word: str) -> Iterator[Candidates]:
    stripped_length = len(word.rstrip(TRAILING_SYMBOLS))
    for i, character in enumerate(word):
        is_plain = character.isalpha() or character in SPACERS or i >= stripped_length
        candidates = [(character, 0.0 if is_plain else _SYMBOL_COST)]
        candidates += [
            (letter, _SUBSTITUTION_COST) for letter in _SUBSTITUTIONS.get(character, "")
        ]
        if i and word[i - 1] == character:
            is_tripled = character * 3 in word[max(i - 2, 0) : i + 2]
            candidates.append(("", _REPETITION_COST if is_tripled else _DOUBLING_COST))
        elif character in SPACERS and 0 < i < stripped_length:
            # Only remove a separator that lies between single characters.
            outer_chars = word[max(i - 2, 0) : i - 1] + word[i + 2 : i + 3]
            if not any(map(str.isalnum, outer_chars)):
                candidates = [
                    (character, _SPACED_WORD_END_COST),
                    *candidates[1:],
                    ("", _SPACER_COST),
                ]
        yield candidates


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pack_doubling_keys(
    before: np.ndarray, letter: np.ndarray, after: np.ndarray
) -> np.ndarray:
    return before.astype(np.int64) << 42 | letter.astype(np.int64) << 21 | after
