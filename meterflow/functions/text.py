"""String clean-up and lookup keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (its 29 Unicode white-space
# characters): tab, line feed, vertical tab, form feed, carriage return,
# the four separators U+001C to U+001F, space, next line, no-break space,
# ogham space mark, U+2000 to U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)
# Each run of white space is tried once, from its start, so long runs inside a text cost little.
_EDGE_SPACE = f"^{WHITE_SPACE_CLASS}++|(?<!{WHITE_SPACE_CLASS}){WHITE_SPACE_CLASS}++\\z"

CACHE_KEY_PREFIX = "city:"


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def cache_key(city: Column) -> Column:
    """Lookup key: ``city:`` plus the lower-cased request text, untrimmed."""
    return F.concat(F.lit(CACHE_KEY_PREFIX), F.lower(city))
