"""Small summaries of many locations that can be stored and combined later.

Quantiles and distinct counts can't be added up like sums. Their sketches can:
each year or quarter is summarised once, and any span of them is answered from
the stored summaries without reading the facts again.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import drop_null_keys, select_grain

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
QUANTILE_SIZE = 1000      # rank errors stay well below 1% of the values
COUNT_BITS = 13           # standard error of a distinct count near 1.1%


def sales_summaries(facts: DataFrame) -> DataFrame:
    """One summary per label and year of the annual sales of single locations.

    A location's codes with the same label count as one value; a location
    whose figures are all unreadable has none.
    """
    annual = drop_null_keys(select_grain(facts, "A"), ["short_names", "date"])
    values = annual.groupBy("state", "location_id", "short_names", "date").agg(F.sum("sales").cast("long").alias("sales"))
    return values.dropna(subset=["sales"]).groupBy("short_names", "date").agg(
        F.count("*").alias("n_values"), F.min("sales").alias("min_sales"), F.max("sales").alias("max_sales"),
        F.kll_sketch_agg_bigint("sales", QUANTILE_SIZE).alias("sketch"))


def combine_years(summaries: DataFrame) -> DataFrame:
    """One summary per label over all the years of `summaries`, with a null date."""
    return summaries.groupBy("short_names").agg(
        F.sum("n_values").alias("n_values"), F.min("min_sales").alias("min_sales"), F.max("max_sales").alias("max_sales"),
        F.kll_merge_agg_bigint("sketch").alias("sketch")).withColumn("date", F.lit(None).cast("date"))


def spread(summaries: DataFrame) -> DataFrame:
    """Count, lowest, low, middle, high and highest value of each summary."""
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return summaries.select("short_names", "date", "n_values", "min_sales", *quantiles, "max_sales")


def location_summaries(facts: DataFrame) -> DataFrame:
    """One summary per label and quarter of which locations reported, whatever the figure."""
    quarterly = drop_null_keys(select_grain(facts, "Q"), ["short_names", "date"])
    location = F.to_json(F.struct("state", "location_id"))
    return quarterly.groupBy("short_names", "date").agg(F.hll_sketch_agg(location, COUNT_BITS).alias("sketch"))


def locations_in_spans(summaries: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Distinct locations of each label from every one of `dates` to every later or equal one.

    `dates` are quarters, in order. For each first quarter the stored sketches
    are united step by step, and the count is read after every step.
    """
    by_label = summaries.groupBy("short_names").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "sketch"))).alias("quarters"))
    starts = by_label.withColumn("from_date", F.explode(F.array(*map(F.lit, dates)).cast("array<date>")))
    later = F.filter(F.array(*map(F.lit, dates)).cast("array<date>"), lambda x: x >= F.col("from_date"))
    start = F.struct(F.lit(None).cast("binary").alias("sketch"), F.array().cast("array<bigint>").alias("counts"))

    def add(done: F.Column, quarter: F.Column) -> F.Column:
        own = F.get(F.array(F.try_element_at("quarters", quarter)), F.lit(0))
        union = F.coalesce(F.hll_union(done["sketch"], own), done["sketch"], own)
        return F.struct(union.alias("sketch"), F.array_append(
            done["counts"], F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).cast("long")).alias("counts"))

    counted = starts.withColumn("later", later).withColumn("counts", F.aggregate("later", start, add)["counts"])
    return counted.select("short_names", "from_date", F.inline(F.arrays_zip("later", "counts"))).select(
        "short_names", "from_date", F.col("later").alias("to_date"), F.col("counts").alias("n_locations"))
