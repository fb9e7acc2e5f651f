"""Text expressions: Unicode trimming and the collated link key."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes are ASCII unless (?U) is set; Python's are Unicode. All
# patterns here use (?U) so white space and word characters mean the same.
UNICODE_SPACE = r"(?U)^\s+|\s+$"


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(c, UNICODE_SPACE, "")


def _accent_table() -> tuple[str, str]:
    """Every letter that is written with an accent, and the letter without it, in any alphabet.

    A letter's canonical decomposition is its base letter and its accents. Letters
    with a stroke or slash do not decompose; they map to the letter they are drawn from.
    """
    strokes = {"ł": "l", "Ł": "L", "đ": "d", "Đ": "D", "ø": "o", "Ø": "O", "ħ": "h", "Ħ": "H",
               "ŧ": "t", "Ŧ": "T", "ƀ": "b", "ı": "i", "ƚ": "l", "ɨ": "i", "ʉ": "u"}
    bases = {}
    for letter in map(chr, range(0xC0, 0x10000)):
        base = unicodedata.normalize("NFD", letter)[0]
        base = strokes.get(base, base)
        # Hangul syllables decompose too, but into letters.
        if base != letter and unicodedata.category(letter)[0] == "L" and all(map(unicodedata.combining, unicodedata.normalize("NFD", letter)[1:])):
            bases[letter] = base
    return "".join(bases), "".join(bases.values())


ACCENTED, ACCENT_BASES = _accent_table()


def strip_accents(c: Column) -> Column:
    """Reduce accented letters to their base letter (``ą`` to ``a``, ``ł`` to ``l``), combining accents included."""
    return F.regexp_replace(F.translate(c, ACCENTED, ACCENT_BASES), r"\p{M}+", "")


def link_key(c: Column) -> Column:
    """The key under which offer links are the same offer.

    Trailing spaces are removed, letters lower-cased and accents removed, so
    the spellings ``.../Oferta-Ł.html `` and ``.../oferta-l.html`` are one offer.
    Leading spaces and inner differences still count.
    """
    return F.lower(strip_accents(F.rtrim(c)))


def text_key(c: Column) -> Column:
    """Same comparison key as :func:`link_key`, for any text column."""
    return link_key(c)
