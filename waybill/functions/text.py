"""Name and address expressions.

Spark's Java regular expressions differ from other dialects in three ways that
matter here: ``\\w`` is ASCII unless ``(?U)`` is given, ``.`` skips newlines
unless ``(?s)`` is given, and ``$`` also matches before a final newline, so
whole-text matches end in ``\\z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

E_MAIL_DOMAIN = "@monitor.ru"

# Characters kept in an e-mail address: Unicode letters and decimal digits,
# '_' and the code points '.' (46) through '@' (64); everything else becomes '_'.
E_MAIL_DISALLOWED = r"[^\p{L}\p{Nd}_.-@]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(*parts: Column | str, sep: str = " ") -> Column:
    """Parts joined by ``sep``; NULL parts are skipped, empty parts kept."""
    return F.concat_ws(sep, *(_col(p) for p in parts))


def e_mail(firstname: Column | str, lastname: Column | str, domain: str = E_MAIL_DOMAIN) -> Column:
    """``first.last@domain`` lower-cased, with disallowed characters replaced by ``_``.

    A NULL name part counts as empty. Nothing is trimmed, so outer spaces
    become ``_`` as well.
    """
    raw = F.concat(F.coalesce(_col(firstname), F.lit("")), F.lit("."),
                   F.coalesce(_col(lastname), F.lit("")), F.lit(domain))
    return F.regexp_replace(F.lower(raw), E_MAIL_DISALLOWED, "_")


def before_first(c: Column | str, sep: str) -> Column:
    """Text before the first ``sep``, or the whole text if there is none."""
    return F.substring_index(_col(c), sep, 1)


def field(c: Column | str, sep: str, n: int) -> Column:
    """The ``n``-th field (1-based) of text split on the literal ``sep``; '' if absent."""
    return F.split_part(_col(c), F.lit(sep), F.lit(n))


def trim_spaces(c: Column | str) -> Column:
    """Removes space characters (only U+0020) at both ends."""
    return F.trim(_col(c))
