"""Reading route durations stored as text.

A readable duration is the whole text ``N day H:MM`` / ``N days HH:MM``, the
time alone (``H:MM`` or ``HH:MM``, minutes 00-59), or ``N day`` / ``N days``
alone. Anything else (``approx 07:45``, ``7:60``, leading spaces) is
unreadable and gives NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

DURATION_PATTERN = r"\A(?:(\d+) days?(?: (\d{1,2}):([0-5]\d))?|(\d{1,2}):([0-5]\d))\z"


def duration_minutes(text: Column | str) -> Column:
    """Minutes of a readable duration text, NULL when unreadable.

    ``N x 1440 + H x 60 + MM``; the arithmetic saturates to NULL on overflow.
    """
    t = F.col(text) if isinstance(text, str) else text
    total = F.try_add(F.try_multiply(_num(t, 1), F.lit(MINUTES_PER_DAY).cast("bigint")),
                      _num(t, 2, 4) * 60 + _num(t, 3, 5))
    return F.when(t.rlike(DURATION_PATTERN), total).cast("bigint")


def _num(text: Column, *groups: int) -> Column:
    """The one of ``groups`` that the duration pattern matched as a number: 0 if none did, NULL if it is too large."""
    part = F.concat(*[F.regexp_extract(text, DURATION_PATTERN, n) for n in groups])
    return F.when(part == "", F.lit(0).cast("bigint")).otherwise(part.try_cast("bigint"))
