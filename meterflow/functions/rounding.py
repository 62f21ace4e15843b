"""Half-to-even rounding of ratios computed from exact integer counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round a double half to even at ``places`` decimals, via its decimal value."""
    return F.bround(value.cast("decimal(38,10)"), places).cast("double")


def percentage_half_even(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole, rounded half to even from the exact counts.

    Whole-number division leaves nothing to round twice: a true tie such as
    1 in 32 (3.125) gives 3.12. Null when whole is 0.
    """
    scale = 10**places
    scaled, whole = part.cast("decimal(20,0)") * F.lit(100 * scale), whole.cast("decimal(20,0)")
    rest = scaled % whole
    quotient = ((scaled - rest) / whole).cast("long")
    up = (rest * 2 > whole) | ((rest * 2 == whole) & (quotient % 2 == 1))
    return F.when(whole > 0, (quotient + up.cast("long")) / F.lit(float(scale)))
