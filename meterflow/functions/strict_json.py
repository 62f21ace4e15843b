"""Members of JSON objects, whole texts only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BAD = "_malformed"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": _BAD}


def _fits_array(text: Column) -> Column:
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    return F.coalesce(F.size(values) == 1, F.lit(False))


def _in_object(text: Column, kind: str) -> Column:
    return F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), f"value {kind},{_BAD} string", _STRICT)


def is_one_value(text: Column) -> Column:
    """True when the text is exactly one JSON value; see :func:`json_members`."""
    return _fits_array(text) & _in_object(text, "string")[_BAD].isNull()


def json_members(text: Column, *names: str) -> Column:
    """A struct of the named members as variants; null unless the text is exactly one JSON object.

    A missing member is null. Of repeated members the last counts, and other members are only checked for
    being JSON. Spark's parser stops after the first value and ignores what follows. A text with something
    after its value fails to parse inside an array or inside an object, whatever it is, so both must succeed.
    """
    members = ",".join(f"{name}:variant" for name in names)
    return F.when(_fits_array(text), _in_object(text, f"struct<{members}>")["value"])
