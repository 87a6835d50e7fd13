"""What the source itself says against the landed figures: its totals and its later corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.amounts import fill_suppressed, is_suppressed
from ..functions.names import parse_code
from ..functions.periods import period_grain, period_start
from .dimensions import TOTAL_LOCATION
from .joins import join_dimension

FIGURE = ["datetyp", "date", "naics"]
FETCH = ["state", "location_id", "fetched_at"]
RAW_COLUMNS = [*FETCH, "year", "naics", "total_taxable"]      # what figures are read from


def figures(rows: DataFrame) -> DataFrame:
    """Raw rows with a readable period and code, their sales parsed."""
    return rows.select(*FETCH, period_grain("year").alias("datetyp"), period_start("year").alias("date"),
                       parse_code("naics").alias("naics"), fill_suppressed("total_taxable").alias("sales"),
                       is_suppressed("total_taxable").alias("suppressed")).dropna(subset=FIGURE)


def statewide_gaps(rows: DataFrame, total_id: str = TOTAL_LOCATION) -> DataFrame:
    """Published state totals beside the sum of the state's locations.

    Covers the states that publish a total. Withheld cells count as 0 in the
    sums and are counted in `n_withheld`.
    """
    totals = rows.where(F.col("location_id") == total_id).select("state").distinct()
    total = F.col("location_id").eqNullSafe(total_id)
    sums = figures(join_dimension(rows, totals, ["state"], "left_semi")).groupBy("state", *FIGURE).agg(
        F.sum(F.when(total, F.col("sales"))).alias("statewide_sales"),
        F.sum(F.when(~total, F.col("sales"))).alias("locations_sales"),
        F.count_if(~total & F.col("suppressed")).alias("n_withheld"))
    return sums.withColumn("gap", F.col("statewide_sales") - F.col("locations_sales"))


def revised_figures(rows: DataFrame) -> DataFrame:
    """Figures that a later fetch of a location changed, added or removed.

    Every figure counts as new in its own fetch and as old in the location's
    next one, so both meet in one aggregate. All fetches of a figure are
    brought together once, for the sums as well as the comparison.
    """
    fetches = Window.partitionBy("state", "location_id").orderBy("fetched_at")
    around = rows.select(*FETCH).dropna().distinct().select(
        *FETCH, F.lag("fetched_at").over(fetches).alias("earlier"), F.lead("fetched_at").over(fetches).alias("later"))
    sums = figures(rows).repartition("state", "location_id", *FIGURE).groupBy(*FETCH, *FIGURE).agg(F.sum("sales").alias("sales"))
    nothing = F.lit(None).cast("long")
    sides = F.array(
        F.struct(F.col("fetched_at"), F.col("earlier").alias("previous_fetched_at"), nothing.alias("old"),
                 F.col("sales").alias("new")),
        F.struct(F.col("later").alias("fetched_at"), F.col("fetched_at").alias("previous_fetched_at"),
                 F.col("sales").alias("old"), nothing.alias("new")))
    both = join_dimension(sums, around, FETCH).select("state", "location_id", *FIGURE, F.inline(sides)).dropna(
        subset=["fetched_at", "previous_fetched_at"])
    compared = both.groupBy("state", "location_id", "fetched_at", "previous_fetched_at", *FIGURE).agg(
        F.max("old").alias("old_sales"), F.max("new").alias("new_sales"))
    return compared.where(~F.col("old_sales").eqNullSafe(F.col("new_sales")))
