"""Convert texts to templates: case-folded tokens with typed slots for numbers, units and names."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchledger.llm.arrays import (
    hash_spans,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    from_utf8_buffer,
    to_utf8_buffer,
)

FIXED, NUMBER, UNIT, NAME = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, area, volume, mass, time, speed, money, proportion, temperature and energy, without a plural s.
UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet ft
    yard mile acre hectare ml milliliter liter litre gallon quart pint cup mg g kg gram kilogram ton tonne ounce oz
    pound lb second minute hour day week month year mph kph $ € £ ¥ cent dollar euro yen rupee % percent
    ° degree celsius fahrenheit kelvin joule calorie watt volt
""".split()
# Common sentence-initial words that should not be classified as names when capitalised.
SENTENCE_OPENERS = """
    a after all an and are as at be before but by calculate compute did do does each every find for from given he her
    his how if in is it its let my no not of on or our she so solve suppose that the their then there these they this
    to was we were what when where which while who why will with you your
""".split()

_GAP, _LETTER, _DIGIT, _SIGN = range(4)


def _classify_character(character: str) -> int:
    """Letters and digits form runs, while a unit sign or a character of a script without spaces is a token alone."""
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _SIGN
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        category[0], _SIGN if character in UNITS else _GAP
    )


def _tokenize(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of tokens, excluding punctuation and whitespace, and each text's offsets into it."""
    data, text_offsets = to_utf8_buffer(texts)
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    class_lookup = np.zeros(code_points.max(initial=127) + 1, np.uint8)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        class_lookup[code_point] = _classify_character(chr(code_point))
    char_classes = class_lookup[code_points]
    is_boundary = np.append(char_classes == _SIGN, True)
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_boundary[np.searchsorted(byte_offsets, text_offsets)] = True
    starts = np.flatnonzero(is_boundary[:-1])
    is_token = char_classes[starts] != _GAP
    segments = from_utf8_buffer(data, np.append(byte_offsets[starts], len(data)))
    return segments.filter(is_token), np.searchsorted(
        byte_offsets[starts[is_token]], text_offsets
    )


@dataclass(frozen=True)
class Tokens:
    """Token hashes and slot types for a batch of texts. ``bounds`` holds each text's offsets into those arrays."""

    values: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize texts and assign slot types. Types are context-independent, so they are the same in any excerpt."""
        tokens, bounds = _tokenize(texts)
        encoded = tokens.dictionary_encode()
        words = pc.utf8_normalize(encoded.dictionary, "NFKC")
        casefolded = pc.replace_substring(
            pc.utf8_lower(pc.utf8_upper(words)), "ß", "ss"
        )
        singular = pc.utf8_rtrim(casefolded, "s")
        is_number = pc.or_(
            pc.utf8_is_numeric(casefolded), pc.is_in(casefolded, pa.array(NUMBER_WORDS))
        )
        is_unit = pc.or_(
            pc.is_in(casefolded, pa.array(UNITS)), pc.is_in(singular, pa.array(UNITS))
        )
        is_capitalised = pc.and_not(
            pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1)),
            pc.utf8_is_upper(words),
        )
        is_name = pc.and_not(
            is_capitalised, pc.is_in(casefolded, pa.array(SENTENCE_OPENERS))
        )
        slots = np.select(
            [np.asarray(mask) for mask in (is_number, is_unit, is_name)],
            [NUMBER, UNIT, NAME],
            FIXED,
        )
        data, offsets = to_utf8_buffer(pc.if_else(is_unit, singular, casefolded))
        indices = encoded.indices.to_numpy()
        return cls(
            hash_spans(data, offsets[:-1], offsets[1:])[indices],
            slots.astype(np.int8)[indices],
            bounds,
        )

    def template(self, slot_types: tuple[int, ...]) -> Tokens:
        """Keep only ``slot_types`` as slots and merge adjacent slots of the same type, as in "3.5" or "Mary Jane"."""
        slots = self.slots * np.isin(np.arange(NAME + 1), slot_types)[self.slots]
        is_boundary = np.ones(len(slots) + 1, bool)
        is_boundary[1:-1] = (slots[1:] != slots[:-1]) | (slots[1:] == FIXED)
        is_boundary[self.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        values = self.values[offsets[:-1]]
        lengths = np.diff(offsets)
        multi_token_idx = np.flatnonzero(lengths > 1)
        tail_lengths = lengths[multi_token_idx] - 1
        tail_hashes = self.values[
            concat_ranges(offsets[multi_token_idx] + 1, tail_lengths)
        ] + concat_ranges(1, tail_lengths).astype(np.uint64)
        np.add.at(
            values,
            multi_token_idx[counts_to_group_ids(tail_lengths)],
            mix64(tail_hashes),
        )
        return Tokens(
            values, slots[offsets[:-1]], np.searchsorted(offsets, self.bounds)
        )

    @property
    def symbols(self) -> np.ndarray:
        """Token hashes, with each slot replaced by a placeholder for its type."""
        return np.where(self.slots == FIXED, self.values, self.slots.astype(np.uint64))
