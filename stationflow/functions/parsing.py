"""Parsing of the raw text fields, never failing on bad input.

Spark runs with ANSI mode on, where a plain cast of bad text throws. These
expressions test the text's shape with cheap character checks and then use
``try_`` functions, so bad text becomes null. They avoid regular expressions
and date formatters on the per-row path, which cost more per reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = "0123456789"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_char(c: Column) -> Column:
    return F.substring(c, 1, 1)


def _last_char(c: Column) -> Column:
    return F.substring(c, -1, 1)


def _is_one_of(char: Column, characters: str) -> Column:
    """Whether a text of one character is among ``characters``. Names the text once, which
    keeps the generated code short where filters repeat it."""
    return F.instr(F.lit(characters), char) > 0


def parse_int_text(c: Column | str) -> Column:
    """Integer written by the text, or null when it is not a 32-bit integer.

    Accepted: optional ASCII blanks (space, tab) around an optional sign and
    ASCII digits only, so ``' 23'`` and ``'+7'`` parse while ``'12.5'``,
    ``'7e0'``, ``'NaN'``, non-ASCII digits and other surrounding control
    characters do not. Blanks are trimmed; the remaining text must start with a
    digit or sign and end with a digit, and ``try_cast`` (which rejects
    anything else inside, and values outside the 32-bit range) does the rest.
    """
    t = F.btrim(_col(c), F.lit(" \t"))
    shaped = _is_one_of(_first_char(t), f"+-{_DIGITS}") & _is_one_of(_last_char(t), _DIGITS)
    return F.when(shaped, t.try_cast("int"))


def int_text_is_bad(c: Column | str) -> Column:
    """True for non-null text that does not parse as an integer reading."""
    c = _col(c)
    return c.isNotNull() & parse_int_text(c).isNull()


def parse_date_text(c: Column | str) -> Column:
    """Calendar date of ``yyyyMMdd`` text: exactly eight ASCII digits naming a
    real day of the proleptic Gregorian calendar from year 1 on; else null
    (``20190230``, ``2019-02-03``, ``2000229``, ``00000000``).

    Eight characters whose first and last are digits and which cast to an
    integer are eight digits; the integer is split arithmetically into year,
    month and day, and ``try_make_timestamp_ntz`` returns null for a day that
    does not exist. The expression stays small, which keeps it inside
    whole-stage code generation where filters repeat it.
    """
    c = _col(c)
    n = c.try_cast("int")
    shaped = (F.length(c) == 8) & _is_one_of(_first_char(c), _DIGITS) & _is_one_of(_last_char(c), _DIGITS)
    year = F.floor(n / 10000).cast("int")
    month = (F.floor(n / 100) % 100).cast("int")
    day = (n % 100).cast("int")
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    # Year 0 would be accepted by the calendar functions; it is not a Gregorian year.
    return F.when(shaped & (n >= 10000), midnight.cast("date"))


def date_text_is_bad(c: Column | str) -> Column:
    """True when the date text does not parse (null text counts as bad)."""
    return parse_date_text(c).isNull()


def country_code(station_id: Column | str) -> Column:
    """The country of a station: the first two characters of its id."""
    return F.substring(_col(station_id), 1, 2)
