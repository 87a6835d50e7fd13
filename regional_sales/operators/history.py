"""Sales figures as they were known on any day, from every fetch ever landed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_dimension
from .revisions import FETCH, FIGURE, figures


def known_periods(rows: DataFrame) -> DataFrame:
    """The days from `known_on` up to, not including, `until` on which each fetch is its location's latest.

    Of several fetches on one day only the last counts. The current fetch has
    no `until`.
    """
    days = rows.groupBy("state", "location_id", F.to_date("fetched_at").alias("known_on")).agg(
        F.max("fetched_at").alias("fetched_at"))
    following = F.lead("known_on").over(Window.partitionBy("state", "location_id").orderBy("known_on"))
    return days.withColumn("until", following)


def sales_as_known(rows: DataFrame) -> DataFrame:
    """State totals of every figure on every day with a fetch, as known at the end of that day.

    A fetch adds its figures on its own day and takes them back on the day of
    the location's next fetch. Running sums over these changes give the totals
    between two changes, which are then repeated for the fetch days in
    between. Fetches are thus never paired with days, and a later fetch
    changes no earlier day. All fetches of a state's figure are brought
    together once, for the sums as well as the changes.
    """
    periods = known_periods(rows)
    sums = figures(rows).repartition("state", *FIGURE).groupBy(*FETCH, *FIGURE).agg(F.sum("sales").alias("sales"), F.count("sales").alias("n_sales"))

    def change(day: str, sign: int) -> F.Column:
        return F.struct(F.col(day).alias("known_on"), (sign * F.coalesce("sales", F.lit(0))).alias("sales"),
                        (sign * F.col("n_sales")).alias("n_sales"), F.lit(sign).alias("n_locations"))

    measures = ["sales", "n_sales", "n_locations"]
    changes = join_dimension(sums, periods, FETCH, "inner").select(
        "state", *FIGURE, F.inline(F.array(change("known_on", 1), change("until", -1)))).dropna(subset=["known_on"]).groupBy(
        "state", *FIGURE, "known_on").agg(*[F.sum(c).cast("long").alias(c) for c in measures])

    order = Window.partitionBy("state", *FIGURE).orderBy("known_on")
    totals = changes.select("state", *FIGURE, *[F.sum(c).over(order).alias(c) for c in measures], F.col("known_on").alias("since"),
                            F.lead("known_on").over(order).alias("until")).where("n_locations > 0")
    days = periods.groupBy("state").agg(F.collect_set("known_on").alias("days"))
    unchanged = F.filter("days", lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until"))))
    return join_dimension(totals, days, ["state"]).select(
        "state", F.explode(unchanged).alias("known_on"), *FIGURE,
        F.when(F.col("n_sales") > 0, F.col("sales")).alias("sales"), "n_locations")
