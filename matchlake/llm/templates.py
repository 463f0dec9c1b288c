"""Convert texts to templates by replacing numbers, names and units with typed placeholders.

"Mia ran 3.5 km" and "John Smith ran twelve miles" both become "<name> ran <number> <unit>". The word lists are
English; digits and uppercase letters are recognised in every script that has them.
"""

import re
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.llm.arrays import RangeHasher, mix64
from matchlake.llm.words import CharClass, Words

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, speed, currency and proportion. Matched only after a number, with optional "s".
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yd yard mi mile
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound
    ml l milliliter millilitre liter litre cup pint quart gallon
    ms s sec second min minute h hr hour day week month year
    mph kph knot
    cent dollar euro yen rupee usd eur gbp
    percent degree
"""

# Words that commonly start a sentence or question. They are not treated as names even when capitalised.
COMMON_WORDS = """
    a an the this that these those each every some all no there here
    i you he she it we they my your his her its our their
    how what when where which who whom whose why
    and but or so if then after before since while because although
    at by for from in of on to with
    is are was were do does did has have had can could will would should
    find give compute calculate solve suppose let write explain
"""

# Unit symbols, which may appear before or after the number.
UNIT_SIGNS = {
    "$": "dollar",
    "€": "euro",
    "£": "pound",
    "¥": "yen",
    "₹": "rupee",
    "%": "percent",
    "°": "degree",
}

_UNIT_SIGN_PATTERN = f"[{re.escape(''.join(UNIT_SIGNS))}]"
_QUANTITY_PATTERN = re.compile(
    rf"({_UNIT_SIGN_PATTERN})?(?<!\w)(\d+(?:[.,:/]\d+)*)(?: ?({_UNIT_SIGN_PATTERN})(?!\d))?"
)
_NUMBER_SEPARATOR_TABLE = str.maketrans(".,:/", "pcts")


class SlotType(IntEnum):
    """The type of a placeholder."""

    NONE = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


class Tokens(NamedTuple):
    """Parallel arrays holding each token's source text index, form hash, slot flag and value hash."""

    owners: np.ndarray
    forms: np.ndarray
    is_slot: np.ndarray
    values: np.ndarray


def tokenize_literal_and_template(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the case-insensitive literal tokens and the template tokens of `texts`.

    Consecutive number words or names separated by a single space or hyphen are merged into one slot.
    """
    words = Words(_normalize_quantities(texts))
    slot_types = _classify_slots(words)
    separators = words.codes[words.stops[:-1]]
    is_adjacent = (words.starts[1:] - words.stops[:-1] == 1) & (
        (separators == ord(" ")) | (separators == ord("-"))
    )
    is_token_start = np.ones(len(slot_types), bool)
    is_token_start[1:] = (
        ~is_adjacent
        | (slot_types[1:] != slot_types[:-1])
        | (slot_types[1:] == SlotType.NONE.value)
    )
    token_starts = np.flatnonzero(is_token_start)
    forms = words.hashes[token_starts]
    values = np.zeros(len(token_starts), np.uint64)
    is_slot = slot_types[token_starts] != SlotType.NONE.value
    values[is_slot] = RangeHasher(words.hashes)(
        token_starts[is_slot], np.append(token_starts, len(slot_types))[1:][is_slot]
    )
    forms[is_slot] = mix64(slot_types[token_starts[is_slot]])
    literal_tokens = Tokens(
        words.owners, words.hashes, np.zeros(len(slot_types), bool), words.hashes
    )
    return literal_tokens, Tokens(words.owners[token_starts], forms, is_slot, values)


def _normalize_quantities(texts: pa.Array) -> pa.Array:
    """Rewrite each quantity as a single-word number followed by its unit, and case-fold ß to "ss"."""

    def format_quantity(match: re.Match) -> str:
        prefix, number, suffix = match.groups()
        return f"{number.translate(_NUMBER_SEPARATOR_TABLE)} {UNIT_SIGNS.get(prefix or suffix, '')} "

    normalized = pc.replace_substring(texts, "ß", "ss").to_pylist()
    for row in np.flatnonzero(pc.match_substring_regex(texts, r"\p{Nd}")):
        normalized[row] = _QUANTITY_PATTERN.sub(format_quantity, normalized[row])
    return pa.array(normalized, pa.string())


def _classify_slots(words: Words) -> np.ndarray:
    first_char_class = words.kinds[words.starts]
    second_char_class = words.kinds[words.starts + 1]
    is_number_word, is_unit, is_common_word = (
        np.asarray(pc.is_in(words.hashes, value_set=hashes))
        for hashes in _hash_word_lists()
    )
    is_number = (first_char_class == CharClass.DIGIT.value) | is_number_word
    is_unit = (
        is_unit
        & np.roll(is_number, 1)
        & (words.owners == np.append(-1, words.owners)[:-1])
    )
    is_name = (
        (first_char_class == CharClass.CAPITAL.value)
        & (second_char_class != CharClass.CAPITAL.value)
        & ~is_common_word
    )
    return np.select(
        [is_number, is_unit, is_name],
        [SlotType.NUMBER, SlotType.UNIT, SlotType.NAME],
        SlotType.NONE,
    )


@cache
def _hash_word_lists() -> list[pa.Array]:
    units = " ".join(f"{unit} {unit}s" for unit in UNITS.split())
    return [
        pa.array(Words(pa.array([word_list])).hashes)
        for word_list in (NUMBER_WORDS, units, COMMON_WORDS)
    ]
