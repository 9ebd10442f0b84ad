"""Text column expressions: field splitting, blank tests, cleaners and tokens.

All are native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(col, sep: str = ",") -> Column:
    """Split on every separator, keeping empty trailing fields; quotes are not honoured.

    ``'a,b,,'`` gives ``['a', 'b', '', '']`` and ``''`` gives ``['']``.
    """
    return F.split(_col(col), re.escape(sep), -1)


def split_legacy(col, sep: str = ",") -> Column:
    """Split the way Java's one-argument ``String.split`` does: drop all empty trailing fields.

    ``'a,,b,,'`` gives ``['a', '', 'b']``; a text of separators only gives ``[]``;
    the empty text gives ``['']`` (nothing matched, so the whole text is the one field).
    """
    c = _col(col)
    esc = re.escape(sep)
    if len(sep) == 1:
        stripped = F.rtrim(c, F.lit(sep))
    else:
        stripped = F.regexp_replace(c, f"(?:{esc})+$", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def field_count(col, sep: str = ",") -> Column:
    """Number of fields under :func:`split_fields`."""
    return F.size(split_fields(col, sep))


def legacy_field_count(col, sep: str = ",") -> Column:
    """Number of fields under :func:`split_legacy`."""
    return F.size(split_legacy(col, sep))


def first_field(col, sep: str = ",") -> Column:
    """Text before the first separator, or the whole text if it has none."""
    return F.substring_index(_col(col), sep, 1)


def is_blank(col) -> Column:
    """True when the text holds no character above U+0020 (what Java's ``trim`` would empty)."""
    return ~_col(col).rlike(r"[^\x00-\x20]")


def scrub_text(col) -> Column:
    """Replace each run of characters other than ASCII letters and underscore with one space.

    No trimming; NULL stays NULL. ``'Net-1 (PPO)'`` gives ``'Net PPO '``.
    """
    return F.regexp_replace(_col(col), "[^A-Za-z_]+", " ")


# Characters removed by strip_chars: digits, square and round brackets, hyphen, question mark,
# comma, underscore and slash.
STRIP_CHARS = "0123456789[]()-?,_/"


def strip_chars(col, chars: str = STRIP_CHARS) -> Column:
    """Delete every listed character and keep all others. ``'Net-1 (PPO)'`` gives ``'Net PPO'``."""
    return F.translate(_col(col), chars, "")


def tokens(col) -> Column:
    """Split a line at every single space (U+0020 only), dropping empty trailing tokens.

    ``'a  b '`` gives ``['a', '', 'b']``, ``''`` gives ``['']`` and ``'  '`` gives ``[]``.
    """
    return split_legacy(col, " ")
