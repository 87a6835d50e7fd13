"""Quarterly sales forecasts, made for past years too, so that their errors can be seen."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import materialize
from .rollups import rollup_sales

SERIES = ["state", "county_name", "short_names"]
CHECKED_YEARS = (2013, 2016)
QUARTERS_AHEAD = 4


def yearly_growth(figures: DataFrame) -> dict[int, float]:
    """For each year, how much sales grew from year to year in all series together before it.

    Only quarters whose series also has the same quarter a year earlier count.
    One row for each year comes to the driver.
    """
    same_quarter = Window.partitionBy(*SERIES, F.quarter("date")).orderBy("date")
    before = F.when(F.lag("date").over(same_quarter) == F.add_months("date", -12), F.lag("sales").over(same_quarter))
    sums = figures.withColumn("before", before).groupBy(F.year("date").alias("year")).agg(
        F.sum(F.when(F.col("before").isNotNull(), F.col("sales"))).alias("now"), F.sum("before").alias("before")).orderBy("year")
    growth, now, earlier = {}, 0, 0
    for row in sums.collect():
        growth[row.year] = now / earlier if now > 0 and earlier > 0 else 1.0
        now, earlier = now + (row.now or 0), earlier + (row.before or 0)
        growth[row.year + 1] = now / earlier if now > 0 and earlier > 0 else 1.0
    return growth


def forecast_sales(facts: DataFrame, checked_years: tuple[int, int] = CHECKED_YEARS,
                   quarters_ahead: int = QUARTERS_AHEAD) -> DataFrame:
    """Sales of each county and label beside their forecast, for past years and the quarters ahead.

    A forecast is the mean of the last two known figures of the same quarter,
    each carried forward by the usual yearly growth. A series without that
    quarter repeats its last figure. Forecasts of a past year use only figures
    from before it. A series has one figure a quarter, so its history is one
    short array.
    """
    figures = materialize(rollup_sales(facts, "Q", [*SERIES, "date"], measures=["sales"]).dropna(subset=["sales"]))
    growth = yearly_growth(figures)
    last = figures.agg(F.max("date").cast("string")).first()[0]
    rates = F.create_map(*[F.lit(x) for pair in (growth or {0: 1.0}).items() for x in pair])
    history = figures.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct("date", "sales"))).alias("history"))

    first, end = checked_years
    past = F.transform(F.filter("history", lambda x: F.year(x["date"]).between(first, end)), lambda x: F.struct(
        x["date"].alias("date"), x["sales"].alias("sales"), F.trunc(x["date"], "year").alias("before"),
        rates[F.year(x["date"])].alias("growth")))
    ahead = F.array(*[F.struct(
        F.add_months(F.lit(last).cast("date"), 3 * n).alias("date"), F.lit(None).cast("long").alias("sales"),
        F.lit("9999-01-01").cast("date").alias("before"), F.lit(growth[max(growth)] if growth else 1.0).alias("growth"))
        for n in range(1, quarters_ahead + 1)])
    wanted = history.select(*SERIES, "history", F.inline(F.concat(past, ahead)))

    def carried(figure: Column) -> Column:
        return figure["sales"] * F.pow("growth", F.year("date") - F.year(figure["date"]))

    known = wanted.withColumn("known", F.filter("history", lambda x: x["date"] < F.col("before"))).withColumn(
        "alike", F.filter("known", lambda x: F.quarter(x["date"]) == F.quarter("date")))
    recent = F.slice("alike", F.greatest(F.size("alike") - 1, F.lit(1)), F.lit(2))
    mean = F.aggregate(recent, F.lit(0.0), lambda total, x: total + carried(x)) / F.size(recent)
    return known.select(*SERIES, "date", "sales", F.when(F.size("alike") > 0, mean).otherwise(
        F.try_element_at("known", F.lit(-1))["sales"].cast("double")).alias("forecast"))
