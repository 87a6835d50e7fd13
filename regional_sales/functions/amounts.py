"""Report amounts: dollar figures, unit counts and withheld cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col, is_signed_digits, strip_ws

# The report prints this token instead of a figure it withholds.
SUPPRESSED_TOKEN = "D"

def parse_amount(c, strict: bool = False) -> Column:
    """Read `$1,234` / `-$1,234` / `1,234` as a 64-bit integer.

    White space is trimmed, every `$` and `,` is dropped, and what remains
    must be an optional minus and digits.  Anything else (null included) is
    null, or raises when `strict` is set and the cell is not null.
    """
    bare = F.translate(strip_ws(c), "$,", "")
    value = F.when(is_signed_digits(bare), bare.try_cast("long"))
    if strict:
        value = F.when(col(c).isNull(), F.lit(None).cast("long")).otherwise(
            F.coalesce(value, F.raise_error(F.concat(
                F.lit("malformed amount: "), col(c)))).cast("long"))
    return value


def is_suppressed(c, token: str = SUPPRESSED_TOKEN) -> Column:
    """True exactly when the cell, trimmed of white space, is the token."""
    return F.coalesce(strip_ws(c) == F.lit(token), F.lit(False))


def fill_suppressed(c, token: str = SUPPRESSED_TOKEN, value: int = 0,
                    strict: bool = False) -> Column:
    """A withheld cell becomes `value`; any other cell goes through parse_amount."""
    return (F.when(is_suppressed(c, token), F.lit(value).cast("long"))
            .otherwise(parse_amount(c, strict)))
