"""Restore words obfuscated with leetspeak, separators or repeated letters, using a noisy channel model.

Each candidate segment is expanded into a lattice of decodings, weighted by the channel cost of the obfuscation. Viterbi
decoding finds the path that minimizes the sum of the channel cost and the character language model cost. The literal
text is always one of the paths, so numbers and names are preserved unless a word is more likely.
"""

import re
from collections.abc import Collection, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridloom.llm.character_model import BOUNDARY, CharacterModel
from gridloom.llm.text import binary_array, flatten_bytes

# Maps each leetspeak symbol to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "£": "l",
    "¢": "c",
    "*": "aeiou",
}
# Characters that may be inserted between the letters of a word, including invisible ones.
SEPARATORS = " .-_*/~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

# Channel costs in nats. A separator is more likely obfuscation between isolated letters, and literal elsewhere.
KEEP_SYMBOL_COST = 6.0
SUBSTITUTE_SYMBOL_COST = 2.0
KEEP_SPACED_SEPARATOR_COST = 1.5
INSERT_SEPARATOR_COST = 4.0
REPEAT_LETTER_COST = 1.0
DOUBLE_LETTER_COST = 6.0

MAX_CACHED_CHUNKS = 200_000
MAX_CACHED_LENGTH = 64

_LETTER = r"[^\W\d_]"
_LEET_SYMBOL = f"[{re.escape(''.join(LEETSPEAK))}]"
_WORD_CHAR = f"(?:{_LETTER}|{_LEET_SYMBOL})"
_INNER_SEPARATOR = f"[{re.escape(SEPARATORS.strip(' '))}]"
_ISOLATED_CHAR = rf"(?!\*){_WORD_CHAR}(?![^\W_])"
# Matches either three or more isolated characters joined by separators, or a word.
SEGMENT_PATTERN = re.compile(
    rf"(?P<singles>{_ISOLATED_CHAR}(?:(?: |{_INNER_SEPARATOR}){{1,3}}{_ISOLATED_CHAR}){{2,}})"
    rf"|{_WORD_CHAR}++(?:{_INNER_SEPARATOR}{_WORD_CHAR}++)*+"
)
PLAIN_LETTERS_PATTERN = re.compile(rf"(?:({_LETTER})(?!\1))*")
REPEATED_CHAR_PATTERN = re.compile(r"(.)(?=\1)")
LONG_RUN_PATTERN = re.compile(r"(.)\1\1")

# (characters consumed, decoded text, channel cost)
Arc = tuple[int, str, float]


class Deobfuscator:
    """Deobfuscates texts with a character model, caching the results for short chunks.

    Words in ``lexicon`` and word prefixes in ``stems`` are added to the vocabulary regardless of corpus frequency.
    """

    def __init__(
        self,
        model: CharacterModel,
        lexicon: Collection[str] = (),
        stems: Collection[str] = (),
    ):
        self._model = model.knowing([*lexicon, *stems])
        words = self._model.words_by_count()
        self._usual_spelling = {
            REPEATED_CHAR_PATTERN.sub("", word): word for word in words
        }
        self._stems = {}
        self._stem_letters = max(map(len, stems), default=0)
        for stem in stems:
            self._stems.setdefault(REPEATED_CHAR_PATTERN.sub("", stem), []).append(stem)
        letters = "".join(sorted(set("".join(words))))
        # Arrow regexes lack backreferences, so treat letters outside the vocabulary's alphabet as possible repeats.
        repeat_patterns = [
            *(2 * letter for letter in letters),
            f"[^\\P{{L}}{letters}]{{3}}",
        ]
        self._any_disguise = "|".join(
            [_LEET_SYMBOL, f"(?: |{_INNER_SEPARATOR})[^\\s]", *repeat_patterns]
        )
        self._restored = {}

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace each candidate segment with its most likely decoding.

        Texts are split into chunks, mostly single words. Only distinct chunks that look obfuscated are decoded.
        """
        data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
        chunk_offsets = _find_chunk_boundaries(data, text_offsets)
        chunks = (
            binary_array(data, chunk_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        is_candidate = pc.match_substring_regex(chunks.dictionary, self._any_disguise)
        decoded = [
            self._restore_chunk(chunk)
            for chunk in chunks.dictionary.filter(is_candidate).to_numpy(False)
        ]
        restored = pc.replace_with_mask(
            chunks.dictionary, is_candidate, pa.array(decoded, pa.large_string())
        )
        data, new_offsets = flatten_bytes(restored.take(chunks.indices))
        return binary_array(
            data, new_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        ).view(pa.large_string())

    def decode(self, lattice: list[list[Arc]], initial_context: str = BOUNDARY) -> str:
        """Decode the lowest-cost lattice path with Viterbi. Each state is a position and a language model context."""
        trellis = {0: {initial_context: (0.0, None)}}
        for position, outgoing_arcs in enumerate(lattice):
            for context, (cost, path) in trellis.pop(position, {}).items():
                for length, decoded, channel_cost in outgoing_arcs:
                    model_cost, next_context = self._model.step(context, decoded)
                    total_cost = cost + channel_cost + model_cost
                    states = trellis.setdefault(position + length, {})
                    if (
                        next_context not in states
                        or total_cost < states[next_context][0]
                    ):
                        states[next_context] = (total_cost, (path, decoded))
        final_states = trellis[len(lattice)]
        _, path = final_states[
            min(
                final_states,
                key=lambda ctx: final_states[ctx][0]
                + self._model.step(ctx, BOUNDARY)[0],
            )
        ]
        decoded_parts = []
        while path:
            path, decoded = path
            decoded_parts.append(decoded)
        return "".join(reversed(decoded_parts))

    def _restore_chunk(self, chunk: str) -> str:
        if (decoded := self._restored.get(chunk)) is None:
            decoded = SEGMENT_PATTERN.sub(self._restore_stretch, chunk)
            if len(self._restored) >= MAX_CACHED_CHUNKS:
                self._restored.clear()
            if len(chunk) <= MAX_CACHED_LENGTH:
                self._restored[chunk] = decoded
        return decoded

    def _restore_stretch(self, match: re.Match) -> str:
        """Decode a segment, preserving numbers, trailing punctuation and plain words without suspicious repeats."""
        segment = match[0].rstrip("!*")
        if segment.isalpha():
            is_candidate = self._has_odd_repeats(segment)
        else:
            is_candidate = any(map(str.isalpha, segment))
        if not is_candidate:
            return match[0]
        # All paths share the unambiguous prefix, so it is only needed for the initial context.
        prefix = PLAIN_LETTERS_PATTERN.match(segment)[0]
        decoded = self.decode(
            build_lattice(segment[len(prefix) :], bool(match["singles"])),
            self._model.context_of(prefix),
        )
        return prefix + decoded + match[0][len(segment) :]

    def _has_odd_repeats(self, word: str) -> bool:
        """Check whether the word has a tripled letter, or differs only in repeats from a more common word or a stem."""
        collapsed = REPEATED_CHAR_PATTERN.sub("", word)
        if collapsed == word:
            return False
        if (
            LONG_RUN_PATTERN.search(word)
            or self._usual_spelling.get(collapsed, word) != word
        ):
            return True
        stems = (
            stem
            for n in range(1, self._stem_letters + 1)
            for stem in self._stems.get(collapsed[:n], ())
        )
        return not all(map(word.startswith, stems))


def build_lattice(segment: str, is_spaced: bool) -> list[list[Arc]]:
    """Return the outgoing arcs for each position. Each arc consumes an entire run of identical characters."""
    arcs = []
    for character, run in groupby(segment):
        length = len(list(run))
        arcs.append(
            [
                (length, decoded, cost)
                for decoded, cost in _iter_decodings(character, length, is_spaced)
            ]
        )
        arcs += [[]] * (length - 1)
    return arcs


def _iter_decodings(
    character: str, length: int, is_spaced: bool
) -> Iterator[tuple[str, float]]:
    is_leet_symbol = character in LEETSPEAK
    is_separator = character in SEPARATORS
    if is_separator and is_spaced:
        yield from ((character * length, KEEP_SPACED_SEPARATOR_COST), ("", 0.0))
        return
    yield character * length, KEEP_SYMBOL_COST * is_leet_symbol
    if is_separator:
        yield "", INSERT_SEPARATOR_COST
    for letter in filter(str.isalpha, LEETSPEAK.get(character, character)):
        for n_letters in range(1, min(length - (not is_leet_symbol), 2) + 1):
            repeat_cost = (
                0.0
                if n_letters == length
                else DOUBLE_LETTER_COST if length == 2 else REPEAT_LETTER_COST
            )
            yield letter * n_letters, SUBSTITUTE_SYMBOL_COST * is_leet_symbol + repeat_cost


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets: text boundaries, plus the position after each space adjacent to two consecutive letters.

    Such a space is never part of a segment, so it is safe to split there.
    """
    is_letter = np.pad((data >= ord("a")) & (data <= ord("z")), 2)
    is_letter_pair = is_letter[:-1] & is_letter[1:]
    is_boundary = np.r_[
        False, (data == ord(" ")) & (is_letter_pair[:-3] | is_letter_pair[3:])
    ]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
