"""Column expressions used across the operators (all JVM-side built-ins)."""

from meterflow.functions.money import minor_to_toman, round_money
from meterflow.functions.patterns import is_pattern, like_pattern, literal_runs
from meterflow.functions.rounding import percentage_half_even, round_half_even
from meterflow.functions.text import cache_key, strip_unicode_space
from meterflow.functions.timefmt import format_day, format_quarter, parse_record_time

__all__ = [
    "cache_key",
    "format_day",
    "format_quarter",
    "is_pattern",
    "like_pattern",
    "literal_runs",
    "minor_to_toman",
    "parse_record_time",
    "percentage_half_even",
    "round_half_even",
    "round_money",
    "strip_unicode_space",
]
