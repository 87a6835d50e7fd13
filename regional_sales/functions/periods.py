"""Period labels and dates.

Labels look like `2005 Quarter 3` or `2005 Annual`, the latter possibly with
trailing text (`2016 Annual (Preliminary)`).  A year and its first quarter
share a start date, so the grain must travel with the date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col, is_digits



def period_grain(c) -> Column:
    """`Q` for `dddd Quarter q` (q in 1-4, nothing after), `A` for
    `dddd Annual` with anything or nothing after, null otherwise.

    Fixed-position checks instead of a regular expression keep this cheap
    on every fact row.
    """
    c = col(c)
    year_ok = is_digits(F.substring(c, 1, 4))
    quarter = ((F.length(c) == 14) & (F.substring(c, 5, 9) == " Quarter ")
               & F.substring(c, 14, 1).isin("1", "2", "3", "4"))
    annual = F.substring(c, 5, 7) == " Annual"
    return (F.when(year_ok & quarter, F.lit("Q"))
            .when(year_ok & annual, F.lit("A")))


def period_start(c) -> Column:
    """First day of the labelled period: quarters start in Jan/Apr/Jul/Oct."""
    c = col(c)
    grain = period_grain(c)
    year = F.substring(c, 1, 4).try_cast("int")
    quarter = F.when(grain == "Q", F.substring(c, 14, 1).try_cast("int")).otherwise(F.lit(1))
    return F.when(grain.isNotNull(), F.make_date(year, quarter * 3 - 2, F.lit(1)))


def format_period(c, pattern: str = "MM/dd/yy") -> Column:
    """Format a date, `MM/dd/yy` for the matrix or `yyyy` for chart labels."""
    return F.date_format(col(c), pattern)


def parse_short_date(c, pivot: int = 68) -> Column:
    """Parse `MM/dd/yy`; two-digit years up to `pivot` are 20yy, later ones 19yy."""
    parts = F.split(col(c), "/")
    month = F.get(parts, 0).try_cast("int")
    day = F.get(parts, 1).try_cast("int")
    yy = F.get(parts, 2).try_cast("int")
    year = F.when(yy <= pivot, yy + 2000).otherwise(yy + 1900)
    ok = (F.size(parts) == 3) & month.isNotNull() & day.isNotNull() & yy.isNotNull()
    return F.when(ok, F.make_date(year, month, day))
