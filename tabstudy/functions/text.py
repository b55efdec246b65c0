"""Text clean-up expressions.

Category and target values arrive in several spellings: different case, and
leading or trailing white space that may be ordinary or non-breaking.  The
expressions here stay inside Spark's generated code; no Python and no regular
expression runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of text: Java's whitespace characters
# (tab, line feed, vertical tab, form feed, carriage return, space) and every
# Unicode space separator, the non-breaking space U+00A0 among them.
EDGE_SPACE = (
    "\t\n\u000b\u000c\r\u0020"
    "\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_spaces(col: Column | str) -> Column:
    """Remove white space, non-breaking spaces included, at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(EDGE_SPACE))


def normalize_text(col: Column | str) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(trim_spaces(col))
