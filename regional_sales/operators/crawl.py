"""Keeping landed rows current: repeats, re-fetches and unreadable rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import is_suppressed, parse_amount
from ..functions.names import parse_code
from ..functions.periods import period_grain
from .joins import join_dimension

LOCATION_KEY = ("state", "location_id")


def dedupe_rows(rows: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (nulls compare equal).

    Identical landings collapse in the map-side partial aggregate, so even a
    page landed many times never gathers its copies in one task.
    """
    return rows.distinct()


def latest_landings(rows: DataFrame, key: Sequence[str] = LOCATION_KEY,
                    fetched_at: str = "fetched_at") -> DataFrame:
    """Rows of each location's latest fetch only, exact repeats kept.

    The latest time per location comes from a partial aggregate, so a hot
    location is never sorted in one task; the rows then meet it in an equi
    semi-join.
    """
    latest = rows.groupBy(*key).agg(F.max(fetched_at).alias(fetched_at))
    return join_dimension(rows, latest, list(key) + [fetched_at], "left_semi").select(*rows.columns)


def latest_fetch(rows: DataFrame, key: Sequence[str] = LOCATION_KEY,
                 fetched_at: str = "fetched_at", gather: Sequence[str] = ()) -> DataFrame:
    """Rows of each location's latest fetch only, exact repeats once.

    Rows with equal `gather` columns end up in one partition. A table written
    in parts by these columns then needs no shuffle of its own.
    """
    kept = latest_landings(rows, key, fetched_at)
    return dedupe_rows(kept.repartition(*gather) if gather else kept)


def row_problem(df: DataFrame) -> F.Column:
    """First failing check of a landed row, or null when it is readable."""
    def bad_amount(c):
        return F.col(c).isNull() | (~is_suppressed(c) & parse_amount(c).isNull())
    return (F.when(period_grain("year").isNull(), "bad_period")
            .when(parse_code("naics").isNull(), "bad_code")
            .when(bad_amount("total_taxable"), "bad_sales")
            .when(bad_amount("units"), "bad_units"))


def split_bad_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readable rows, unreadable rows with a `reason`)."""
    tagged = rows.withColumn("reason", row_problem(rows))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad
