"""Money arithmetic: exact decimals in between, doubles in and out.

Charges arrive as doubles in minor units, whole ones as a rule; 10,000 units are
one toman. Converting each row to a decimal keeps sums exact, and rounding
happens once, half up, after aggregating.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MINOR_UNITS_PER_TOMAN = 10_000
#: Amounts up to this many units, either way, have an exact decimal with four places, and so do sums of billions of them.
LARGEST_AMOUNT = 1e25
_UNITS_TYPE, TOMAN_TYPE = "decimal(33,4)", "decimal(38,8)"


def minor_to_toman(amount: Column, units: int = MINOR_UNITS_PER_TOMAN) -> Column:
    """Exact toman value of an amount of up to ``LARGEST_AMOUNT``, to the ten-thousandth of a unit; null stays null."""
    scale = Decimal(1) / Decimal(units)
    return (amount.cast(_UNITS_TYPE) * F.lit(scale)).cast(TOMAN_TYPE)


def round_money(value: Column, places: int = 2) -> Column:
    """Round a decimal half up and return it as a double."""
    return F.round(value, places).cast("double")
