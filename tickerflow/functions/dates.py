"""Lenient calendar-day parsing and time-zone independent day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerflow.functions.text import strip_unicode

MICROS_PER_DAY = 86_400_000_000

# 'YYYY-MM-DD', optionally followed by 'T' or a space and a time of day.
_ISO_DAY = r"^(\d{4}-\d{2}-\d{2})(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:?\d{2})?)?$"
# 'MM/DD/YYYY'.
_US_DAY = r"^\d{2}/\d{2}/\d{4}$"


def lenient_date(col: Column | str) -> Column:
    """Parse delivered date text to DATE; anything unreadable (or impossible) gives NULL, never an error."""
    s = strip_unicode(col)
    iso = F.regexp_extract(s, _ISO_DAY, 1)
    return (
        F.when(F.length(iso) > 0, F.try_to_date(iso, "yyyy-MM-dd"))
        .when(s.rlike(_US_DAY), F.try_to_date(s, "MM/dd/yyyy"))
    )


def day_start_micros(day: Column | str) -> Column:
    """Microseconds since the epoch at midnight UTC of a DATE, independent of the session time zone."""
    d = F.col(day) if isinstance(day, str) else day
    return F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)


def micros(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)
