"""White-space handling that matches Python's ``str.strip`` and ``\\s``.

Spark's ``trim`` removes only spaces and Java's ``\\s`` misses several Unicode
spaces, so the pipeline uses an explicit character set everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python treats as white space: TAB, LF, VT, FF, CR,
# U+001C-U+001F, SPACE, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regex character class, valid in Java and RE2 syntax.
WS_CLASS = (
    r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

BYTE_ORDER_MARK = "\ufeff"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (Python's 29 characters)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """True when the value is empty or white space only."""
    return strip_ws(col) == F.lit("")


def drop_bom(col: Column | str) -> Column:
    """Remove one leading byte-order mark."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.startswith(BYTE_ORDER_MARK), F.substring(c, 2, 1 << 30)).otherwise(c)


def split_words(col: Column | str) -> Column:
    """Lower-cased words separated by white-space runs, with no empty words."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_remove(F.split(F.lower(c), WS_CLASS + "+"), "")
