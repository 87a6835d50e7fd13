"""Rollups of the sales facts.

All presets are one function: keep one grain, leave out rows missing a
group key, sum the measures.  Spark plans each as a partial aggregate before
the shuffle and a final one after it, so a hot key is combined map-side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import drop_null_keys, select_grain, union_all

MEASURES = ("sales", "units")
TOTAL_LABEL = "Statewide"


def rollup_sales(facts: DataFrame, grain: str | None, keys: Sequence[str],
                 require: Sequence[str] = ("county_name",),
                 measures: Sequence[str] = MEASURES) -> DataFrame:
    """Sum `measures` by `keys` over facts of one grain.

    Rows with a null key, or a null column of `require`, are left out.
    Sums ignore nulls and are null when every value is null.
    """
    if grain is not None:
        facts = select_grain(facts, grain)
    needed = list(dict.fromkeys([*keys, *require]))
    facts = drop_null_keys(facts, needed)
    return facts.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])


def base_rollup(facts: DataFrame) -> DataFrame:
    """Facts summed to the finest keys of any rollup, null keys included.

    Every rollup below gives the same result from these few rows as from the
    facts themselves.
    """
    return facts.groupBy("state", "county_name", "short_names", "naics", "datetyp", "date").agg(
        *[F.sum(m).cast("long").alias(m) for m in MEASURES])


def county_industry_quarterly(facts):
    return rollup_sales(facts, "Q", ["state", "county_name", "short_names", "naics", "date"])


def county_industry_annual(facts):
    return rollup_sales(facts, "A", ["state", "county_name", "short_names", "naics", "date"])


def county_quarterly(facts):
    return rollup_sales(facts, "Q", ["state", "county_name", "date"])


def county_annual(facts):
    return rollup_sales(facts, "A", ["state", "county_name", "date"])


def county_group_annual(facts):
    """Codes that share a label, such as 44 and 45, form one row."""
    return rollup_sales(facts, "A", ["state", "county_name", "short_names", "date"])


def state_annual(facts):
    return rollup_sales(facts, "A", ["state", "date"])


def state_quarterly(facts):
    return rollup_sales(facts, "Q", ["state", "date"])


def state_industry_annual(facts):
    """Groups whose sums are zero are kept."""
    return rollup_sales(facts, "A", ["state", "naics", "short_names", "date"])


def with_statewide(rollup: DataFrame, geo: str = "county_name",
                   keys: Sequence[str] = ("state", "short_names", "date"),
                   label: str = TOTAL_LABEL, measures: Sequence[str] = MEASURES) -> DataFrame:
    """The rollup's rows plus a total over `geo` per `keys`, labelled `label`.

    Totals are summed from the rollup's own rows, a table far smaller than
    the facts, and in the same plan the rollup's shuffle is reused.
    """
    totals = (rollup.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
              .withColumn(geo, F.lit(label)))
    return union_all(rollup, totals.select(*rollup.columns))


def annual_growth(rollup: DataFrame) -> DataFrame:
    """Each row's sales beside those of exactly one year earlier, and the growth between them."""
    years = Window.partitionBy("state", "county_name", "short_names").orderBy("date")
    before = F.when(F.lag("date").over(years) == F.add_months("date", -12), F.lag("sales").over(years))
    grown = rollup.withColumn("previous_sales", before).withColumn("change", F.col("sales") - F.col("previous_sales"))
    return grown.select("state", "county_name", "short_names", "date", "sales", "previous_sales", "change",
                        F.when(F.col("previous_sales") > 0, F.col("change") / F.col("previous_sales")).alias("growth"))


def suppression_summary(facts: DataFrame) -> DataFrame:
    """Cells and withheld cells per county and year of the annual facts."""
    f = drop_null_keys(select_grain(facts, "A"), ["county_name", "date"])
    return (f.groupBy("state", "county_name", "date")
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.count(F.when(F.col("suppressed"), True)).alias("n_suppressed")))


def reconcile_totals(annual: DataFrame, quarterly: DataFrame, industry: DataFrame) -> DataFrame:
    """Per state and year: annual total, sum of its quarters, sum over codes."""
    q = (quarterly.groupBy("state", F.year("date").alias("year"))
         .agg(F.sum("sales").cast("long").alias("quarterly_sales"),
              F.count(F.lit(1)).cast("int").alias("n_quarters")))
    i = (industry.groupBy("state", "date")
         .agg(F.sum("sales").cast("long").alias("industry_sales")))
    a = annual.select("state", "date", F.year("date").alias("year"),
                      F.col("sales").alias("annual_sales"))
    out = a.join(q, ["state", "year"], "left").join(i, ["state", "date"], "left")
    return out.select(
        "state", F.col("year").cast("int"), "annual_sales", "quarterly_sales",
        F.coalesce("n_quarters", F.lit(0)).alias("n_quarters"), "industry_sales",
        (F.col("annual_sales") - F.col("quarterly_sales")).alias("quarter_gap"))


def trailing_year(facts: DataFrame) -> DataFrame:
    """Quarterly sales by county and label beside the total of the last four calendar quarters.

    The window goes by date, so an absent quarter never pulls in an older one;
    `n_quarters` tells how many quarters the total covers.
    """
    keys = ["state", "county_name", "short_names"]
    quarters = rollup_sales(facts, "Q", [*keys, "date"], measures=["sales"])
    month = F.year("date") * 12 + F.month("date")
    year = Window.partitionBy(*keys).orderBy(month).rangeBetween(-9, 0)
    return quarters.select(*keys, "date", "sales", F.sum("sales").over(year).alias("trailing_sales"),
                           F.count("*").over(year).cast("int").alias("n_quarters"))


def totals_at_every_level(facts: DataFrame) -> DataFrame:
    """Totals of every pair of a geographic and an industry level, in one table.

    Each level is summed from the finer one below it. The facts of a county and
    period are brought together once, which serves all levels up to the county.
    `geo_level` and `industry_level` tell a total from an unknown county, label
    or code, which forms a group of its own.
    """
    period, places, industries = ["datetyp", "date"], ["state", "county_name", "location_id"], ["short_names", "naics"]

    def total(rows: DataFrame, n_places: int, n_industries: int) -> DataFrame:
        return rows.groupBy(*period, *places[:n_places], *industries[:n_industries]).agg(
            *[F.sum(m).cast("long").alias(m) for m in MEASURES])

    locations = total(drop_null_keys(facts, period).repartition(*period, "state", "county_name"), 3, 2)
    counties = total(locations, 2, 2)
    states = total(counties, 1, 2)
    sources = {"location": locations, "county": counties, "state": states, "all": states}
    levels = [total(rows, 3 - i, 2 - j).withColumns({"geo_level": F.lit(geo), "industry_level": F.lit(industry)})
              for i, (geo, rows) in enumerate(sources.items()) for j, industry in enumerate(["code", "label", "all"])]
    return union_all(*levels).select("geo_level", "industry_level", *period, *places, *industries, *MEASURES)


def largest_industries(rollup: DataFrame, top: int = 5) -> DataFrame:
    """The labels with the largest sales of each county and year, equal sales by name.

    Only `top` rows of a group leave each task before they meet.
    """
    ranks = Window.partitionBy("state", "county_name", "date").orderBy(F.desc("sales"), "short_names")
    return rollup.dropna(subset=["sales"]).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top).select(
        "state", "county_name", "date", "rank", "short_names", "sales")


def specialization(rollup: DataFrame) -> DataFrame:
    """Each label's share of its county's sales, its share in the whole state, and how the two compare.

    A share of a total that is zero or negative is null.
    """
    def total(*keys: str) -> F.Column:
        return F.sum("sales").over(Window.partitionBy(*keys))

    def part(value: F.Column, whole: F.Column) -> F.Column:
        return F.when(whole > 0, value / whole)

    totals = rollup.select("state", "county_name", "short_names", "date", "sales",
                           total("state", "date", "county_name").alias("county_sales"),
                           total("state", "date", "short_names").alias("label_sales"), total("state", "date").alias("state_sales"))
    shares = totals.select("state", "county_name", "short_names", "date", "sales",
                           part(F.col("sales"), F.col("county_sales")).alias("share"),
                           part(F.col("label_sales"), F.col("state_sales")).alias("state_share"))
    return shares.withColumn("quotient", part(F.col("share"), F.col("state_share")))
