"""Text cleaning as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (what str.strip removes, plus the
# information separators U+001C..U+001F that Python also treats as space).
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove Unicode white space from both ends (``trim`` alone keeps tabs and newlines)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Strip both ends; an empty or white-space-only value becomes NULL."""
    s = strip_text(c)
    return F.when(s != F.lit(""), s)
