"""Strict text-to-value parsing that never throws under ANSI mode.

Every parser first checks the text's shape with a regular expression and then uses a ``try_``
conversion, so bad input becomes NULL instead of failing the job, and lenient casts (which trim
blanks or accept ``+``) cannot let malformed text through.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_2_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
SIGNED_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Date layouts accepted in the feeds: ISO and day-first, and the month-first layout of the
# retail transaction files.
ISO_DATE = "yyyy-MM-dd"
DAY_FIRST_DATE = "dd-MM-yyyy"
MONTH_FIRST_DATE = "MM-dd-yyyy"
FEED_DATE_FORMATS = (ISO_DATE, DAY_FIRST_DATE)
RETAIL_DATE_FORMATS = (MONTH_FIRST_DATE, ISO_DATE)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(col, type_: str = "int") -> Column:
    """Optional minus and ASCII digits that fit ``type_`` (``int`` or ``bigint``), else NULL."""
    c = _col(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_))


def decimal_text(col, precision: int = 12, scale: int = 2) -> Column:
    """Optional minus, digits and at most two decimal places, as ``decimal(precision, scale)``."""
    c = _col(col)
    return F.when(c.rlike(DECIMAL_2_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def signed_number(col) -> Column:
    """Decimal text with an optional sign, as a double (marks and similar small numbers)."""
    c = _col(col)
    return F.when(c.rlike(SIGNED_DECIMAL_TEXT), c.try_cast("double"))


def number_text(col, type_: str = "double") -> Column:
    """Any plain or scientific number text, as ``type_`` (``float`` or ``double``), else NULL."""
    c = _col(col)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast(type_))


def _shape(fmt: str) -> str:
    return "^" + "".join("[0-9]" if ch.isalpha() else re.escape(ch) for ch in fmt) + "$"


def date_any(col, formats=FEED_DATE_FORMATS) -> Column:
    """The first layout whose exact digit shape matches and that gives a valid calendar date."""
    c = _col(col)
    return F.coalesce(*[F.when(c.rlike(_shape(f)), F.try_to_date(c, f)) for f in formats])


def utc_timestamp(col, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Read wall-clock text as a UTC instant, whatever the session time zone is."""
    c = _col(col)
    return F.when(c.rlike(_shape(fmt)), F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(fmt + " Z")))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def empty_to_null(col) -> Column:
    """Empty text as NULL; any other text unchanged."""
    c = _col(col)
    return F.when(c != "", c)
