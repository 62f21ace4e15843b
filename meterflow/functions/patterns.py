"""Wildcard lookups: requests read as case-insensitive whole-name patterns.

``%`` matches any run of characters, ``_`` exactly one, and a backslash makes
the next character literal whatever it is. A request ending in an unpaired
backslash matches nothing. Spark's LIKE only accepts an escape before ``%``,
``_`` or the escape itself, so redundant escapes are dropped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ESCAPE = "\\"
# Any character that makes a request a pattern rather than a plain name.
PATTERN_CHARS = r"[%_\\]"
# Escaped special characters are kept, an escape before anything else is dropped.
_ESCAPES = r"(?s)(\\[%_\\])|\\(.)"
# Noncharacters that stand for the literal backslash, % and _ while a pattern is split at its wildcards.
_LITERALS = {"\\": "\ufdd0", "%": "\ufdd1", "_": "\ufdd2"}


def is_pattern(city: Column) -> Column:
    """True when the request holds ``%``, ``_`` or a backslash."""
    return city.rlike(PATTERN_CHARS)


def like_pattern(city: Column) -> Column:
    """Spark LIKE pattern (escape ``\\``) for a request, null when it can match nothing."""
    dangling = F.regexp_replace(city, r"(?s)\\.", "").endswith(ESCAPE)
    return F.when(~dangling, F.regexp_replace(city, _ESCAPES, "$1$2"))


def literal_runs(pattern: Column) -> Column:
    """The characters between a pattern's wildcards, escapes resolved, in order; runs may be empty.

    Every match starts with the first run, ends with the last and contains the
    others. For patterns produced by :func:`like_pattern`. Each step is a plain
    scan, so patterns may have any length.
    """
    for literal, stand_in in _LITERALS.items():
        pattern = F.replace(pattern, F.lit(ESCAPE + literal), F.lit(stand_in))
    return F.transform(
        F.split(pattern, "[%_]"), lambda run: F.translate(run, "".join(_LITERALS.values()), "".join(_LITERALS))
    )
