"""Format rules of the transport schema, as Java regular expressions.

Letters are case-sensitive, ``\\d`` is ASCII digits, ``\\A``/``\\z`` anchor the
whole text. A NULL value passes every format rule.
"""

from __future__ import annotations

from pyspark.sql import Column

# Passport and licence numbers: 2 digits, whitespace, 2 digits, whitespace,
# 6 digits at the start; anything may follow.
DOCUMENT_PATTERN = r"\A\d{2}\s\d{2}\s\d{6}"

# Driving-licence category codes accepted in a comma-separated category list.
LICENCE_CODES = ["A", "A1", "B", "B1", "BE", "C", "C1", "CE", "C1E", "D", "D1", "DE", "D1E", "E", "M", "Tb", "Tm"]

_CODE = "(?:" + "|".join(LICENCE_CODES) + ")"
CATEGORY_PATTERN = rf"\A{_CODE}(?:\s*,\s*{_CODE})*\z"

# Number-plate letters: the Cyrillic letters that have Latin look-alikes.
PLATE_LETTERS = "АВЕКМНОРСТУХ"

# A letter, 3 digits, 2 letters, or 2 letters, 3 digits; the 3 digits are not
# 000; then a 2-3 digit region code and RUS.
PLATE_PATTERN = (
    rf"\A(?:[{PLATE_LETTERS}](?!000)\d{{3}}[{PLATE_LETTERS}]{{2}}|[{PLATE_LETTERS}]{{2}}(?!000)\d{{3}})"
    r"\d{2,3}RUS\z"
)

# Durations must end in H:MM or HH:MM, optionally after a day count; any
# prefix is allowed.
DURATION_FORMAT_PATTERN = r"(?:\d{1,2}\s+days?\s+)?[0-2]?\d:[0-5]\d\z"


def matches(c: Column, pattern: str) -> Column:
    """True when ``c`` matches ``pattern``; NULL for a NULL value."""
    return c.rlike(pattern)
