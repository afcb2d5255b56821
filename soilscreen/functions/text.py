"""Text normalisation shared by every join key and report column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() is true: ASCII tab..carriage
# return, the information separators U+001C-U+001F, space, next line, no-break
# space, ogham space mark, U+2000-U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (null stays null).

    Trimming with an explicit character set is comparatively costly per row,
    and most values need none, so it runs only when the first or last
    character is white space (two one-character lookups otherwise).
    """
    c = _col(c)
    ws = F.lit(WHITESPACE)
    padded = ws.contains(F.substring(c, 1, 1)) | ws.contains(F.right(c, F.lit(1)))
    return F.when(padded, F.btrim(c, ws)).otherwise(c)


def norm_key(c: Column | str) -> Column:
    """Join-key form of a label: stripped, then lower-cased."""
    return F.lower(strip(c))


def norm_sample_type(c: Column | str) -> Column:
    """Sample type as a label: stripped, lower-cased, '_' read as a space."""
    return F.translate(norm_key(c), "_", " ")


def is_blank(c: Column | str) -> Column:
    """True for null or a text holding only white space."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def stored_length(c: Column | str) -> Column:
    """Length in characters with trailing spaces not counted, as VARCHAR(n) measures it."""
    return F.length(F.rtrim(_col(c)))
