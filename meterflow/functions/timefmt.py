"""Event-time parsing and report labels.

Usage records carry their event time as text ``yyyy/MM/dd HH:mm:ss``. Only
that exact shape is accepted: two-digit fields, no surrounding characters,
and a real calendar time (February 30 and hour 24 are rejected). The parsed
value is a zoneless ``TIMESTAMP_NTZ`` so windows fall on calendar boundaries
whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of an event time: yyyy/MM/dd HH:mm:ss with ASCII digits only.
RECORD_TIME_SHAPE = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:[0-5]\d\z"

# Report labels: days as yyyy/MM/dd, 15-minute windows time first.
DAY_LABEL = "yyyy/MM/dd"
QUARTER_LABEL = "HH:mm:ss yyyy/MM/dd"


def parse_record_time(col: Column) -> Column:
    """Zoneless timestamp of ``col``, or null when it is not an exact, real time."""
    # Once the shape is checked the fields sit at fixed offsets, so cheap
    # substrings replace six regex extractions per record.
    offsets = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    parts = [F.substring(col, pos, length).cast("int") for pos, length in offsets]
    return F.when(col.rlike(RECORD_TIME_SHAPE), F.try_make_timestamp_ntz(*parts))


def format_day(ts: Column) -> Column:
    """``yyyy/MM/dd`` label of a zoneless timestamp or date."""
    return F.date_format(ts, DAY_LABEL)


def format_quarter(ts: Column) -> Column:
    """Time-first ``HH:mm:ss yyyy/MM/dd`` label of a 15-minute window start."""
    return F.date_format(ts, QUARTER_LABEL)
