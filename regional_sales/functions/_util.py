"""Small helpers shared by the Column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\r\f\v"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.trim(col(c), F.lit(WHITE_SPACE))


def required(c, name: str) -> Column:
    """The value itself; a null stops the job."""
    return F.coalesce(col(c), F.raise_error(F.lit(f"unreadable or missing {name}")))


def is_digits(c) -> Column:
    """True when the text is one or more ASCII digits (cheaper than a regex)."""
    c = col(c)
    return (F.length(c) > 0) & (F.translate(c, "0123456789", "") == "")


def is_signed_digits(c) -> Column:
    """True for an optional leading minus followed by one or more digits."""
    c = col(c)
    unsigned = F.when(c.startswith("-"), F.substring(c, 2, 1 << 30)).otherwise(c)
    return is_digits(unsigned)
