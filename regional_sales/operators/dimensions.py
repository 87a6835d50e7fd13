"""Dimensions: periods, the crawl plan, industries and the location -> county map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import clean_location_name, is_parent_marker, parent_name, parse_code
from .joins import join_dimension

TOTAL_LOCATION = "Statewide"

# Period tokens requested ahead of the yearly ones, and each year's tokens.
LEADING_PERIODS = ("2018Q1", "2017Q4")
YEAR_TOKENS = ("AN", "Q1", "Q2", "Q3", "Q4")

# Code range and tax type every report request asks for.
CODE_FROM, CODE_TO, TAX_TYPE = 11, 99, 45

# Public-administration code the sector page does not list.
EXTRA_SECTORS = ((99, "Other Govmt."),)


def period_tokens(first_year: int = 2005, last_year: int = 2016,
                  extra: Sequence[str] = LEADING_PERIODS) -> list[str]:
    """The requested period tokens in request order."""
    return list(extra) + [f"{y}{t}" for y in range(first_year, last_year + 1) for t in YEAR_TOKENS]


def period_calendar(spark: SparkSession, first_year: int = 2005, last_year: int = 2016,
                    extra: Sequence[str] = LEADING_PERIODS) -> DataFrame:
    """One row per requested period token: position, token, year, grain, quarter."""
    tokens = F.array(*[F.lit(t) for t in period_tokens(first_year, last_year, extra)])
    cal = spark.range(1).select(F.posexplode(tokens).alias("position", "token"))
    suffix = F.substring("token", 5, 2)
    return cal.select(
        F.col("position").cast("int"), "token",
        F.substring("token", 1, 4).cast("int").alias("year"),
        F.when(suffix == "AN", "A").otherwise("Q").alias("grain"),
        F.when(suffix != "AN", F.substring("token", 6, 1).cast("int")).alias("quarter"))


def results_url(criteria_url) -> "F.Column":
    """Address of the results report beside a criteria page address."""
    folder = F.regexp_extract(criteria_url, r"^([^?]*/)", 1)
    return F.concat(folder, F.lit("Results.aspx"))


def request_manifest(locations: DataFrame, levels: Sequence[str] = ("2",),
                     periods: Sequence[str] | None = None, base_url=None) -> DataFrame:
    """One report request per industry level and listed location.

    `locations` has state, location_seq, location_id and `base_url` (a
    column or name holding the results address).  The state total omits the
    location parameter.
    """
    periods = ",".join(periods or period_tokens())
    base = F.col(base_url) if isinstance(base_url, str) else base_url
    lvl = F.col("naics_level")
    location = F.when(F.col("location_id") == TOTAL_LOCATION, F.lit("")).otherwise(
        F.concat(F.lit("&Location="), F.col("location_id")))
    url = F.concat(base, F.lit("?Year="), F.col("periods"),
                   F.lit(f"&Code1={CODE_FROM}&Code2={CODE_TO}&Sumby=n"), lvl,
                   F.lit("&SicNaics="), lvl, F.lit("&Jurisdiction="), F.col("state"),
                   location, F.lit(f"&Format=HTML&TaxType={TAX_TYPE}"))
    return (locations
            .withColumn("naics_level", F.explode(F.array(*[F.lit(x) for x in levels])))
            .withColumn("periods", F.lit(periods))
            .select("state", "location_seq", "location_id", "naics_level", "periods",
                    url.alias("url")))


def build_industry_lookup(sectors: DataFrame, labels: DataFrame | None = None,
                          extra: Sequence[tuple[int, str]] = EXTRA_SECTORS) -> DataFrame:
    """Codes, sector names and short labels, one row per two-digit code.

    `sectors` has `codes` text (a code, or a range such as `31-33` that
    stands for every code in it) and `names`.  `labels` maps long names to
    short chart labels; names it does not list keep their own name.
    """
    spark = sectors.sparkSession
    rng = F.regexp_extract("codes", r"^\s*([0-9]+)\s*-\s*([0-9]+)\s*$", 0) != ""
    lo = F.when(rng, F.regexp_extract("codes", r"([0-9]+)", 1)).otherwise(F.col("codes"))
    hi = F.when(rng, F.regexp_extract("codes", r"-\s*([0-9]+)", 1)).otherwise(F.col("codes"))
    lo, hi = parse_code(lo), parse_code(hi)
    when = F.col("fetched_at") if "fetched_at" in sectors.columns else F.lit(None)
    expanded = (sectors
                .select(F.explode(F.when(lo.isNotNull() & (hi >= lo), F.sequence(lo, hi)))
                        .alias("codes"), "names", when.cast("timestamp_ntz").alias("_at")))
    if extra:
        added = spark.createDataFrame(list(extra), "codes int, names string")
        expanded = expanded.unionByName(added.withColumn("_at", F.lit(None).cast("timestamp_ntz")))
    if labels is not None:
        expanded = recode_names(expanded, labels)
    else:
        expanded = expanded.withColumn("short_names", F.col("names"))
    # one row per code: the latest listing wins, then the smallest name
    pick = F.struct(F.coalesce("_at", F.lit("0001-01-01").cast("timestamp_ntz")),
                    F.struct(F.col("names"), F.col("short_names")))
    return (expanded.groupBy("codes").agg(F.max(pick).alias("_v"))
            .select(F.col("codes").cast("int"), "_v.col2.names", "_v.col2.short_names"))


def recode_names(df: DataFrame, labels: DataFrame, column: str = "names") -> DataFrame:
    """Add `short_names`: the label of `column` in `labels`, else the name itself.

    The label table maps the sector names of one listing page, so it is
    broadcast.
    """
    short = labels.select(F.col("names").alias("_n"), F.col("short_names").alias("_s"))
    return (df.join(F.broadcast(short), df[column] == short["_n"], "left")
            .withColumn("short_names", F.coalesce("_s", column)).drop("_n", "_s"))


def attach_industry(facts: DataFrame, lookup: DataFrame, code: str = "naics") -> DataFrame:
    """Left-join the short label by code; unknown codes keep a null label.

    The lookup is broadcast if its size was checked (see `facts.local_lookup`),
    else joined as its size demands.
    """
    lk = lookup.select(F.col("codes").alias("_code"), F.col("short_names"))
    return facts.join(lk, facts[code] == lk["_code"], "left").drop("_code")


def forward_fill(df: DataFrame, column: str, order_by: Sequence[str],
                 partition_by: Sequence[str] = (), output: str | None = None,
                 bucket_width: int = 1 << 16) -> DataFrame:
    """Carry the last non-null `column` down in `order_by` order.

    The first order column is cut into ranges of `bucket_width`, so no
    window ever sorts more than one range of one partition, however skewed
    the partition keys are.  Values are filled within each range, the last
    value of every range is carried across the small table of ranges, and a
    range's rows take that carried value until their own first value.  The
    order key must be unique within a partition.
    """
    output = output or column
    parts = list(partition_by)
    order = [F.col(c) for c in order_by]
    bucket = F.floor(F.col(order_by[0]) / F.lit(bucket_width)).cast("long")
    staged = df.withColumn("_bucket", bucket)
    within = (Window.partitionBy(*parts, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = staged.withColumn("_local", F.last(column, ignorenulls=True).over(within))
    ranked = F.when(F.col(column).isNotNull(), F.struct(*order))
    lasts = (staged.groupBy(*parts, "_bucket")
             .agg(F.max_by(column, ranked).alias("_last")))
    before = (Window.partitionBy(*parts).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = lasts.select(*parts, "_bucket",
                         F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    return (staged.join(carry, parts + ["_bucket"], "left")
            .withColumn(output, F.coalesce("_local", "_carry"))
            .drop("_bucket", "_local", "_carry"))


def location_county_map(rows: DataFrame, total_id: str = TOTAL_LOCATION) -> DataFrame:
    """Each location of `rows` with its order, clean name, marker flag and county.

    A location whose clean name contains the marker word opens a county;
    within a state in `location_seq` order every location takes the county
    of the last marker at or before it, null before the first.  Only the
    locations present count, so cities of a county whose marker page is
    missing take the previous county.
    """
    locs = (rows.where(F.col("location_id") != total_id)
            .groupBy("state", "location_id")
            .agg(F.min("location_seq").alias("location_seq"),
                 F.max_by("location_name", "fetched_at").alias("_name"))
            .withColumn("location_name", clean_location_name("_name"))
            .withColumn("is_marker", is_parent_marker("location_name"))
            .withColumn("_county", parent_name("location_name")))
    filled = forward_fill(locs, "_county", ["location_seq", "location_id"], ["state"],
                          output="county_name")
    return filled.select("state", "location_id", "location_seq", "location_name",
                         "is_marker", "county_name")


def assign_counties(rows: DataFrame, total_id: str = TOTAL_LOCATION,
                    landed: DataFrame | None = None) -> DataFrame:
    """Rows other than the state total, each with its location's county.

    `landed` has the rows that tell all locations, by default `rows` itself.
    """
    rows = rows.where(F.col("location_id") != total_id)
    counties = location_county_map(rows if landed is None else landed, total_id).select("state", "location_id", "county_name")
    return join_dimension(rows, counties, ["state", "location_id"])
