"""Flat-array representations of the characters, words and word shingles in a chunk of texts.

A word is a run of letters, marks and digits in any script. Words are compared case-insensitively by 64-bit hash.
"""

import unicodedata
from collections.abc import Sequence
from enum import IntEnum
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchlake.llm.arrays import (
    RangeHasher,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)

# Unicode has no letters, digits or spaces beyond its first four planes.
_TABLE_SIZE = 0x40000


class CharClass(IntEnum):
    """Character classes. DIGIT and above are word characters."""

    SYMBOL = 0
    SPACE = 1
    NEWLINE = 2
    FULL_STOP = 3
    PUNCTUATION = 4
    DIGIT = 5
    LETTER = 6
    CAPITAL = 7


# Newlines, sentence terminators, and symbols that Unicode classifies as punctuation but that are rare in prose.
_CHAR_CLASS_OVERRIDES = {
    "\n\r": CharClass.NEWLINE,
    ".!?…。！？": CharClass.FULL_STOP,
    "#%&*@\\_": CharClass.SYMBOL,
}
_CHAR_CLASS_BY_CATEGORY = {
    "L": CharClass.LETTER,
    "M": CharClass.LETTER,
    "N": CharClass.DIGIT,
    "P": CharClass.PUNCTUATION,
    "Z": CharClass.SPACE,
}


class Shingles(NamedTuple):
    """Word n-grams, stored as parallel arrays of text index, first word index and hash."""

    owners: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray


class Words:
    """Word boundaries and hashes for a sequence of concatenated, newline-terminated texts.

    `starts` and `stops` are each word's character offsets in that sequence, and `owners` is its text index.
    `text_starts` and `first_words` are the offsets of each text's first character and first word.
    """

    def __init__(self, texts: pa.Array):
        strings = [text or "" for text in texts.to_pylist()]
        class_table, lowercase_table = _character_tables()
        self.codes = code_points("\n".join([*strings, ""]))
        self.kinds = class_table.take(self.codes, mode="clip")
        self.text_starts = sizes_to_offsets(
            np.array([len(text) + 1 for text in strings], np.int64)
        )
        boundaries = np.flatnonzero(
            np.diff(self.kinds >= CharClass.DIGIT.value, prepend=False)
        )
        self.starts = boundaries[::2]
        self.stops = boundaries[1::2]
        self.first_words = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first_words)
        self.hash_characters = RangeHasher(
            lowercase_table.take(self.codes, mode="clip")
        )
        self.hashes = self.hash_characters(self.starts, self.stops)

    @cached_property
    def owners(self) -> np.ndarray:
        return sizes_to_parent_indices(self.counts)

    def shingles(self, width: int, keep_short: bool = False) -> Shingles:
        """Return all shingles of `width` words. With `keep_short`, a text with fewer words forms a single shingle."""
        widths = (
            np.clip(self.counts, 1, width)
            if keep_short
            else np.full(len(self.counts), width)
        )
        shingle_counts = np.maximum(self.counts - widths + 1, 0)
        text_indices = sizes_to_parent_indices(shingle_counts)
        first_words = concat_ranges(self.first_words[:-1], shingle_counts)
        return Shingles(
            text_indices,
            first_words,
            RangeHasher(self.hashes)(first_words, first_words + widths[text_indices]),
        )

    def span(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open character spans from `first_words` through `last_words`, relative to each text."""
        text_offsets = self.text_starts[self.owners[first_words]]
        return (
            self.starts[first_words] - text_offsets,
            self.stops[last_words] - text_offsets,
        )


def lowercase_letters(texts: Sequence[str]) -> list[bytes]:
    """Return each text as lowercase UTF-8, with every run of non-letters collapsed to a single space."""
    class_table, lowercase_table = _character_tables()
    codes = code_points("\n".join([*texts, ""]))
    is_letter = class_table.take(codes, mode="clip") >= CharClass.LETTER.value
    normalised = np.where(
        is_letter, lowercase_table.take(codes, mode="clip"), np.uint32(ord(" "))
    )
    normalised[np.cumsum([len(text) + 1 for text in texts], dtype=np.int64) - 1] = ord(
        "\n"
    )
    keep_mask = is_letter | np.roll(is_letter, 1) | (normalised == ord("\n"))
    return (
        normalised[keep_mask].tobytes().decode("utf-32-le").encode().split(b"\n")[:-1]
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map each code point to its character class and its lowercase code point."""
    class_table = np.fromiter(
        (_classify_character(chr(code)) for code in range(_TABLE_SIZE)), np.uint8
    )
    for characters, char_class in _CHAR_CLASS_OVERRIDES.items():
        class_table[code_points(characters)] = char_class
    return class_table, np.fromiter(
        (ord(chr(code).lower()[0]) for code in range(_TABLE_SIZE)), np.uint32
    )


def _classify_character(character: str) -> CharClass:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return CharClass.CAPITAL
    return (
        CharClass.SPACE
        if character.isspace()
        else _CHAR_CLASS_BY_CATEGORY.get(category[0], CharClass.SYMBOL)
    )
