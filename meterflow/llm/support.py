"""Small Spark helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table of at most this many narrow rows (some 30 MB) may be broadcast.
BROADCAST_ROWS = 1_000_000
#: A word as a regular expression: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def small(df: DataFrame) -> DataFrame:
    """Mark a settled table for broadcasting if it has few rows; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
