"""Number expressions for locale-formatted quote and offer values.

All parsing is null-safe: text that is not a number gives null, never an
error, so one bad cell cannot stop a job (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagewright.functions.text import trim_unicode

# Quote tables: digit groups separated by ASCII spaces, a dot as decimal mark.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Offer pages: digit groups separated by one white-space character of any
# kind (space, no-break space), an optional decimal comma.
GROUPED_NUMBER = r"(?U)[0-9]+(?:\s[0-9]+)*(?:,[0-9]+)?"

# A price label: the first grouped number followed, after optional white
# space, by the currency sign in any case.
PRICE_AMOUNT = r"(?iU)([0-9]+(?:\s[0-9]+)*(?:,[0-9]+)?)\s*zł"

# Wide enough for any value a page can carry; narrowed when stored.
WIDE_DECIMAL = "decimal(38,6)"

# Floor words that carry a number: ground floor and basement.
FLOOR_WORDS = {"parter": 0, "suterena": -1}


def parse_spaced_number(c: Column, type_: str = "decimal(20,4)") -> Column:
    """Read ``1 234.50``: remove ASCII spaces, then a plain decimal with a dot.

    Anything else (``-``, empty, a no-break space left in, letters) is null.
    """
    s = F.regexp_replace(c, " ", "")
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(type_))


def _grouped_to_decimal(s: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(s, r"(?U)\s", ""), ",", ".").try_cast(WIDE_DECIMAL)


def parse_grouped_number(c: Column) -> Column:
    """First grouped number of a text, as a wide decimal: ``48,5 m²`` is 48.5, ``1 200 zł`` is 1200."""
    return _grouped_to_decimal(F.regexp_substr(c, F.lit(GROUPED_NUMBER)))


def price_from_labels(labels: Column) -> Column:
    """Offer price from its header labels: the amount of the last label holding one, else 0."""
    amounts = F.filter(F.transform(labels, lambda l: F.regexp_extract(l, PRICE_AMOUNT, 1)), lambda a: a != "")
    last = F.when(F.size(amounts) > 0, F.element_at(amounts, -1))
    return F.coalesce(_grouped_to_decimal(last), F.lit(0).cast(WIDE_DECIMAL))


def first_digit_run(c: Column) -> Column:
    """First run of ASCII digits as a whole number (``więcej niż 10`` is 10), else null."""
    return F.regexp_substr(c, F.lit("[0-9]+")).try_cast("decimal(38,0)")


def parse_floor(c: Column) -> Column:
    """Floor number: the first digit run, else ``parter`` 0 and ``suterena`` -1, else null."""
    v = trim_unicode(c)
    words = F.when(v == "parter", F.lit(FLOOR_WORDS["parter"])).when(v == "suterena", F.lit(FLOOR_WORDS["suterena"]))
    return F.coalesce(first_digit_run(v), words.cast("decimal(38,0)"))


def fits(c: Column, type_: str) -> Column:
    """True when a non-null value can be stored in ``type_`` without overflow."""
    return c.isNull() | c.try_cast(type_).isNotNull()


def round_half_even(c: Column, places: int = 3) -> Column:
    """Round a decimal to ``places`` with exact halves going to the even digit, as a double.

    The input must be an exact decimal (a double would already have lost the tie).
    """
    return F.bround(c, places).cast("double")
