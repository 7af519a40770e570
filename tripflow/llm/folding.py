"""Normalize text to plain lower-case words, reversing obfuscations used to evade filters."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from tripflow.llm import arrays

# Cyrillic, Greek and other homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВьΒ",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏł",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟø",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Leetspeak substitutions: digits and symbols used in place of letters.
DIGIT_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_SUBSTITUTIONS = {"!": "i", "$": "s", "@": "a"}

_SPACE, _DROPPED = ord(" "), 0
_ALPHABETIC_PLANES = 0x20000


def fold_texts(texts: Sequence[str]) -> tuple[str, np.ndarray]:
    """Fold the texts and return them concatenated, with their offsets.

    Each text has a single space between words and at both ends. Case, accents, invisible
    characters and homoglyphs are always folded. Digits map to letters only next to a letter, and
    symbols only inside a word or, for ``$``, at its start. ``l`` also folds to ``i``, because
    ``1`` and ``I`` can stand for either letter.
    """
    offsets = arrays.lengths_to_offsets([len(text) + 2 for text in texts])
    codes = _build_folding_table()[
        arrays.to_code_points("".join(f" {text} " for text in texts))
    ]
    codes, offsets = _drop_code_points(codes == _DROPPED, codes, offsets)

    starts, ends = arrays.find_true_runs((codes >= ord("0")) & (codes <= ord("9")))
    in_word = (codes[starts - 1] >= ord("a")) | (codes[ends] >= ord("a"))
    _substitute(codes, starts[in_word], ends[in_word], DIGIT_SUBSTITUTIONS)

    starts, ends = arrays.find_true_runs(
        np.any([codes == ord(symbol) for symbol in SYMBOL_SUBSTITUTIONS], axis=0)
    )
    has_valid_start = (codes[starts - 1] != _SPACE) | (codes[starts] == ord("$")) & (
        ends - starts == 1
    )
    in_word = has_valid_start & (codes[ends] != _SPACE)
    _substitute(codes, starts[in_word], ends[in_word], SYMBOL_SUBSTITUTIONS)
    _substitute(
        codes,
        starts[~in_word],
        ends[~in_word],
        dict.fromkeys(SYMBOL_SUBSTITUTIONS, " "),
    )

    is_space = codes == _SPACE
    is_repeated_space = is_space & np.roll(is_space, 1)
    is_repeated_space[offsets[:-1]] = False
    codes, offsets = _drop_code_points(is_repeated_space, codes, offsets)
    return codes.tobytes().decode("utf-32-le"), offsets


def _drop_code_points(
    drop_mask: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return codes[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _substitute(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: dict
) -> None:
    """Apply an ASCII substitution table in place to each ``[start, end)`` range."""
    indices = arrays.concat_ranges(starts, ends - starts)
    codes[indices] = np.array([ord(table.get(chr(c), chr(c))) for c in range(128)])[
        codes[indices]
    ]


@cache
def _build_folding_table() -> np.ndarray:
    """Build a lookup table that maps every code point to its folded form."""
    to_latin = {
        glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code in range(_ALPHABETIC_PLANES):
        base = unicodedata.normalize("NFKD", chr(code))[0]
        category = unicodedata.category(base)
        if category in ("Mn", "Me", "Cf"):
            table[code] = _DROPPED
        elif category[0] in "LMN" or base in SYMBOL_SUBSTITUTIONS:
            lower = base.lower()[0]
            table[code] = ord(
                to_latin.get(base, to_latin.get(lower, lower)).replace("l", "i")
            )
        else:
            table[code] = _SPACE
    return table
