"""Helpers for normalizing identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower, nullif, substring, trim, when

# Every character with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    # Fast path: most trimmed strings start and end with visible ASCII, so they can skip the slower Unicode trim.
    trimmed = trim(text)
    starts_visible, ends_visible = (
        F.ascii(part).between(ord("!"), ord("~"))
        for part in (trimmed, substring(trimmed, -1, 1))
    )
    return when(starts_visible & ends_visible, trimmed).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_icao24(address: Column | str) -> Column:
    """Strip and lowercase a transponder address to match the key format of the result tables."""
    return lower(strip(address))
