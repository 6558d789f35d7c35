"""Parsing of the free-form time texts found in the customer and session feeds.

Accepted forms, after trimming white space: ``YYYY-MM-DD``,
``YYYY-MM-DD HH:MM:SS`` and ``YYYY-MM-DDTHH:MM:SS``; the last two may carry
fractional seconds and a trailing ``Z``. All times are UTC wall clock and are
returned as ``TIMESTAMP_NTZ``. Anything else -- impossible calendar dates,
other layouts, empty text -- becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
DATE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?\z"

MICROS_PER_DAY = 86_400_000_000


def parse_time_text(text: Column) -> Column:
    """Parse a time text into ``TIMESTAMP_NTZ``; NULL when it is not a valid time.

    The layout is checked with a regular expression first, so the lenient
    string-to-timestamp cast only ever sees the accepted forms; ``try_cast``
    then turns impossible dates (``0000-00-00``, ``2015-02-30``) into NULL.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+\z", "")
    body = F.regexp_replace(trimmed, r"Z\z", "")
    as_ts = F.when(
        trimmed.rlike(DATE_TIME) | trimmed.rlike(DATE_ONLY),
        body,
    )
    return as_ts.try_cast("timestamp_ntz")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (floor), as INT.

    Works on exact microsecond counts of wall-clock time (independent of the
    session time zone), so a gap of one day minus one microsecond gives 0 and
    a start after the end gives a negative value.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    # micros - pmod(micros, day) is an exact multiple of a day, so the
    # division below is exact and the result is the floor, also for negatives.
    floored = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return floored.cast("int")
