"""Values and labels as the stacked bar chart shows them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col, strip_ws


def cell_value(c) -> Column:
    """A matrix cell read as text becomes a 64-bit integer; blank is 0.

    `123` and `123.0` both give 123; text that is not a number gives null.
    """
    text = F.coalesce(F.nullif(strip_ws(c), F.lit("")), F.lit("0"))
    return text.try_cast("decimal(38,6)").cast("long")


def axis_label(value, places: int = 9, suffix: str = "B", prefix: str = "$") -> Column:
    """`$<value / 10^places>B` with every digit, such as `$0.05B` or `$12B`."""
    number = col(value).cast("decimal(20,0)")
    digits = F.abs(number).cast("string")
    digits = F.lpad(digits, F.greatest(F.length(digits), F.lit(places + 1)), F.lit("0"))
    whole = F.substring(digits, F.lit(1), F.length(digits) - places)
    text = F.regexp_replace(F.concat(whole, F.lit("."), F.right(digits, F.lit(places))), r"\.?0+$", "")
    return F.concat(F.lit(prefix), F.when(number < 0, "-").otherwise(""), text, F.lit(suffix))


def scaled_label(value, name=None, unit: int = 10 ** 9, suffix: str = "B",
                 prefix: str = "$") -> Column:
    """`<name> $<value / unit rounded>B`, halves rounding toward +infinity.

    The division is decimal, so the rounding is exact: 2.5 billion gives
    `$3B`, -2.5 billion `$-2B`.
    """
    scaled = col(value).cast("decimal(20,0)") / F.lit(unit).cast("decimal(20,0)")
    rounded = F.floor(scaled + F.lit(0.5).cast("decimal(2,1)")).cast("long")
    text = F.concat(F.lit(prefix), rounded.cast("string"), F.lit(suffix))
    if name is None:
        return text
    return F.concat(col(name), F.lit(" "), text)
