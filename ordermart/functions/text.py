"""Text cleaning and comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a raw value: the Unicode White_Space
# characters (tab, line feed, vertical tab, form feed, carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space) plus the four information separators U+001C to U+001F,
# which Python's str.strip() also removes.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Collation under which names of restaurants, cities, items and categories
# compare: case- and accent-insensitive ('Cafe' equals 'Café').
NAME_COLLATION = "UNICODE_CI_AI"


def clean(c: Column | str) -> Column:
    """Strip outer white space; an empty result (or NULL) becomes NULL.

    Looking for so many characters is slow, so it is left out where a value starts and ends with
    visible ASCII characters (``!`` to ``~``).
    """
    c = F.col(c) if isinstance(c, str) else c
    last = F.substring(c, -1, 1)
    bare = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(bare, c).otherwise(F.nullif(F.btrim(c, F.lit(WHITESPACE)), F.lit("")))


def collated(c: Column | str) -> Column:
    """The value under the name collation, for joins and groups."""
    c = F.col(c) if isinstance(c, str) else c
    return F.collate(c, NAME_COLLATION)
