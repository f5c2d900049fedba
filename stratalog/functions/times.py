"""Reading the free-text event time of a log line as a typed time.

Silver keeps the event time as text exactly as the line wrote it. Reports read
it as ``TIMESTAMP_NTZ`` when it has the shape ``YYYY-MM-DD HH:MM:SS`` with an
optional ``T`` instead of the space, an optional fraction of one to six digits
after ``.`` or ``,`` and an optional trailing ``Z``. Anything else (epoch
digits, month names, padding, impossible dates) reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.,][0-9]{1,6})?Z?\z"
)


def event_time(ts: Column | str) -> Column:
    """The timestamp text as ``TIMESTAMP_NTZ``, or null when it has another shape."""
    c = F.col(ts) if isinstance(ts, str) else ts
    normalised = F.translate(F.regexp_replace(c, "Z$", ""), "T,", " .")
    return F.when(c.rlike(EVENT_TIME_PATTERN), normalised.try_cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds for two zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hour_of(col: str):
    """A zone-less time cut to its hour (``date_trunc`` would pass through the
    session's time zone, where some hours are missing)."""
    second = F.expr(f"extract(SECOND FROM {col})")
    return F.col(col) - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(col), second)
