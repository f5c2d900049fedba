"""The regex rule that turns a raw log line into four fields.

A line has the shape ``[time] LEVEL (service): message``. The rule *searches*
the line, so text before the leftmost match (host names, pids) is ignored.
The level must be a run of ASCII capitals, the service cannot contain ``)``,
and the message runs to the first line feed (a carriage return is kept).
Captures are stripped of white space. A line that does not match keeps its
stripped text as the message with the default level and service.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratalog.functions.text import WS_CLASS, strip_ws

LOG_LINE_PATTERN = (
    r"\[([^\]]+)\]" + WS_CLASS + r"+([A-Z]+)" + WS_CLASS + r"+\(([^)]+)\):"
    + WS_CLASS + r"*([^\n]+)"
)

DEFAULT_LEVEL = "UNKNOWN"
DEFAULT_SERVICE = "unknown"


def regex_fields(raw: Column | str) -> Column:
    """Struct ``(timestamp, level, service, message)`` extracted by the regex rule.

    ``timestamp`` is null exactly when the line does not match: the bracketed
    time capture needs at least one character, so an empty capture means no
    match. Null input is read as the empty string.
    """
    text = F.coalesce(F.col(raw) if isinstance(raw, str) else raw, F.lit(""))
    ts = F.regexp_extract(text, LOG_LINE_PATTERN, 1)
    matched = ts != F.lit("")
    return F.struct(
        F.when(matched, strip_ws(ts)).alias("timestamp"),
        F.when(matched, F.upper(F.regexp_extract(text, LOG_LINE_PATTERN, 2)))
        .otherwise(F.lit(DEFAULT_LEVEL))
        .alias("level"),
        F.when(matched, strip_ws(F.regexp_extract(text, LOG_LINE_PATTERN, 3)))
        .otherwise(F.lit(DEFAULT_SERVICE))
        .alias("service"),
        F.when(matched, strip_ws(F.regexp_extract(text, LOG_LINE_PATTERN, 4)))
        .otherwise(strip_ws(text))
        .alias("message"),
    )
