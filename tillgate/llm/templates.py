"""Tokenize texts into templates: lowercase words without punctuation, and typed slots for numbers, names and units.

"Alice walks 3.5 km" and "Mary Ann walks twelve miles" both normalize to ``<name> walks <number> <unit>``.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np

from tillgate.llm.arrays import (
    mix64,
    lengths_to_offsets,
    find_runs_from_breaks,
    hash_spans,
)

# Token types. A slot's value stores its type in the two lowest bits.
WORD, NUMBER, NAME, UNIT = range(4)
TYPE_MASK = 3

_OTHER, _LETTER, _DIGIT, _IDEOGRAPH, _SIGN = range(5)

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed and currency. Only tagged as units directly after a number.
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    mph kph degree degrees percent
    cent cents dollar dollars euro euros yen peso pesos rupee rupees usd eur gbp
""".split()
# English words that often start a sentence. Any other capitalized word is treated as a name.
OPENING_WORDS = """
    a after all also an and are as at before but by calculate can did do does each every find for from given he her
    his how if in is it its let no not now of on or she since so solve some suppose that the their then there these
    they this to we what when where which while who why with you
""".split()


class Tokens(NamedTuple):
    """Flattened token hashes, slot values (0 for a plain word) and token counts per text."""

    hashes: np.ndarray
    values: np.ndarray
    per_text: np.ndarray


class TemplateTokenizer:
    """Tokenizes blocks of texts using vectorized operations on their UTF-16 code units."""

    def __init__(self) -> None:
        characters = [chr(code) for code in range(1 << 16)]
        self._kinds = np.array(
            [_classify_character(character) for character in characters], np.uint8
        )
        self._lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint16
        )
        self._numbers, self._units, self._openers = map(
            _WordSet, (NUMBER_WORDS, UNIT_WORDS, OPENING_WORDS)
        )

    def read(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Return the literal tokens and the template tokens. Only the literal tokens are case-insensitive."""
        encoded = [f"\n\n{text}\n\n".encode("utf-16-le") for text in texts]
        code_units = np.frombuffer(b"".join(encoded), "<u2")
        text_offsets = lengths_to_offsets(
            np.array([len(text) // 2 for text in encoded])
        )
        kinds = self._character_kinds(code_units)
        lowered = self._lower.take(code_units)

        boundaries = (
            np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] >= _IDEOGRAPH)) + 1
        )
        start_indices = np.flatnonzero(kinds[boundaries])
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        words = hash_spans(lowered.view(np.uint8), 2 * starts, 2 * ends)
        literal = Tokens(
            words,
            np.zeros(len(words), np.uint64),
            np.diff(starts.searchsorted(text_offsets)),
        )

        types = np.zeros(len(words), np.uint8)
        token_kinds = kinds[starts]
        is_upper = code_units != lowered
        capitalized = np.flatnonzero(
            is_upper[starts] & ~is_upper[starts + 1] & (ends - starts > 1)
        )
        types[capitalized[~self._openers.holds(words[capitalized])]] = NAME
        types[(token_kinds == _DIGIT) | self._numbers.holds(words)] = NUMBER
        after_number = (
            np.flatnonzero((types[:-1] == NUMBER) & (starts[1:] - ends[:-1] <= 1)) + 1
        )
        types[after_number[self._units.holds(words[after_number])]] = UNIT
        types[token_kinds == _SIGN] = UNIT

        # Move a prefix symbol after its number so that "$5" has the same template as "5 dollars".
        prefixes = np.flatnonzero(
            (token_kinds[:-1] == _SIGN) & (kinds[ends[:-1]] == _DIGIT)
        )
        words = words.copy()
        for array in (words, types):
            array[prefixes], array[prefixes + 1] = array[prefixes + 1], array[prefixes]

        # Merge multi-word values such as "Mary Ann" and "twenty-one" into a single slot.
        breaks = (types[1:] != types[:-1]) | (types[1:] == WORD)
        same_type = np.flatnonzero(~breaks)
        breaks[same_type] = (starts[same_type + 1] - ends[same_type] != 1) | ~np.isin(
            code_units[ends[same_type]], list(b" -")
        )
        run_starts, _ = find_runs_from_breaks(breaks, len(words))
        hashes = np.add.reduceat(words, run_starts)
        types = types[run_starts]
        slots = np.flatnonzero(types)
        values = np.zeros(len(run_starts), np.uint64)
        values[slots] = hashes[slots] << 2 | types[slots]
        hashes[slots] = mix64(types[slots].astype(np.uint64))
        return literal, Tokens(
            hashes, values, np.diff(starts[run_starts].searchsorted(text_offsets))
        )

    def _character_kinds(self, code_units: np.ndarray) -> np.ndarray:
        """Classify code units. Separators between digits count as digits; signs such as % count only next to a number."""
        kinds = self._kinds.take(code_units)
        is_digit = kinds == _DIGIT
        between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
        kinds[between_digits[np.isin(code_units[between_digits], list(b".,:/"))]] = (
            _DIGIT
        )
        signs = np.flatnonzero(kinds == _SIGN)
        kinds[
            signs[~(is_digit[signs - 2] | is_digit[signs - 1] | is_digit[signs + 1])]
        ] = _OTHER
        return kinds


class _WordSet:
    """Tests word hashes for membership in a small set. A low-bits lookup table prefilters most non-members."""

    def __init__(self, words: list[str]) -> None:
        offsets = 2 * lengths_to_offsets(np.array([len(word) for word in words]))
        data = np.frombuffer("".join(words).encode("utf-16-le"), np.uint8)
        self._hashes = hash_spans(data, offsets[:-1], offsets[1:])
        self._low_bits = np.zeros(1 << 16, bool)
        self._low_bits[self._hashes.astype(np.uint16)] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = self._low_bits.take(hashes.astype(np.uint16))
        found[found] = np.isin(hashes[found], self._hashes)
        return found


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Nd":
        return _DIGIT
    if category == "Sc" or character in "%°":
        return _SIGN
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    return _LETTER if category[0] in "LM" else _OTHER
