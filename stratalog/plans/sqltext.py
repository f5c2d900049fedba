"""SQL fragments (DuckDB dialect) that state the pipeline's rules in SQL.

They state the reports in SQL; tests run those statements over
the same tables to check the Spark jobs.
"""

from __future__ import annotations

from stratalog.functions.fields import LOG_LINE_PATTERN
from stratalog.functions.text import WHITESPACE
from stratalog.functions.times import EVENT_TIME_PATTERN

WS_LITERAL = "'" + WHITESPACE + "'"
PATTERN_LITERAL = "'" + LOG_LINE_PATTERN + "'"
TIME_PATTERN_LITERAL = "'" + EVENT_TIME_PATTERN + "'"


def strip_sql(expr: str) -> str:
    """SQL that strips Python's white space from an expression."""
    return f"trim({expr}, {WS_LITERAL})"


def regex_fields_sql(raw: str = "raw_text") -> str:
    """Select-list of the four regex fields of ``raw``."""
    t = f"coalesce({raw}, '')"

    def g(i: int) -> str:
        return f"regexp_extract({t}, {PATTERN_LITERAL}, {i})"

    m = f"({g(1)} <> '')"
    return (
        f"CASE WHEN {m} THEN {strip_sql(g(1))} END AS timestamp, "
        f"CASE WHEN {m} THEN upper({g(2)}) ELSE 'UNKNOWN' END AS level, "
        f"CASE WHEN {m} THEN {strip_sql(g(3))} ELSE 'unknown' END AS service, "
        f"CASE WHEN {m} THEN {strip_sql(g(4))} ELSE {strip_sql(t)} END AS message"
    )


def event_time_sql(ts: str = "timestamp") -> str:
    """SQL that reads timestamp text as a typed time (null for other shapes)."""
    norm = f"replace(replace(regexp_replace({ts}, 'Z$', ''), 'T', ' '), ',', '.')"
    return (
        f"CASE WHEN regexp_matches({ts}, {TIME_PATTERN_LITERAL}) "
        f"THEN try_cast({norm} AS TIMESTAMP) END"
    )


def parsed_bronze_sql() -> str:
    """A subquery of raw_logs with the four regex fields and event_time."""
    return (
        f"(SELECT *, {event_time_sql('timestamp')} AS event_time FROM "
        f"(SELECT *, {regex_fields_sql('raw_text')} FROM raw_logs) p0)"
    )


def silver_with_time_sql() -> str:
    """A subquery of structured_logs with ``event_time``."""
    return f"(SELECT *, {event_time_sql('timestamp')} AS event_time FROM structured_logs)"
