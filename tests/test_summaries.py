"""Stored summaries against exact quantiles and counts, and figures known over time, on facts made up for these tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from regional_sales.operators import rollups, summaries
from regional_sales.operators.history import sales_as_known

QUARTERS = [dt.date(2014 + i // 4, i % 4 * 3 + 1, 1) for i in range(8)]


@pytest.fixture(scope="module")
def annual(spark):
    values = F.floor(F.exp(F.rand(1) * 12)).cast("long")
    return spark.range(60_000).select(
        F.lit("AAA").alias("state"), F.format_string("%05d", F.col("id") % 20_000).alias("location_id"), F.lit("A").alias("datetyp"),
        F.make_date(2014 + F.floor(F.col("id") / 20_000).cast("int"), F.lit(1), F.lit(1)).alias("date"),
        F.when(F.col("id") % 7 > 0, "Retail").otherwise("Mining").alias("short_names"), values.alias("sales")).checkpoint()


def test_quantiles_stay_within_one_percent_of_the_ranks(annual):
    yearly = summaries.sales_summaries(annual).checkpoint()
    two_years = yearly.where("date > '2014-06-01'")
    cases = [(row, annual.where(F.col("date") == row.date)) for row in summaries.spread(yearly).collect()]
    cases += [(row, annual) for row in summaries.spread(summaries.combine_years(yearly)).collect()]
    cases += [(row, annual.where("date > '2014-06-01'")) for row in summaries.spread(summaries.combine_years(two_years)).collect()]
    assert len(cases) == 10
    for row, facts in cases:
        values = np.array([x.sales for x in facts.where(F.col("short_names") == row.short_names).select("sales").collect()])
        assert (row.n_values, row.min_sales, row.max_sales) == (len(values), values.min(), values.max())
        for name, q in summaries.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= q + 0.01 and (values <= row[name]).mean() >= q - 0.01


def test_few_values_have_exact_quantiles(spark):
    facts = spark.createDataFrame([("AAA", f"{i:04}", "A", QUARTERS[0], "Retail", v) for i, v in enumerate(
        [10, 20, 30, 40, 50, 60, 70, 80, 90, 100, None])] + [("BBB", "0001", "A", QUARTERS[0], "Mining", 7)],
        "state string, location_id string, datetyp string, date date, short_names string, sales long")
    found = {r.short_names: tuple(r)[2:] for r in summaries.spread(summaries.sales_summaries(facts)).collect()}
    assert found == {"Retail": (10, 10, 10, 50, 90, 100), "Mining": (1, 7, 7, 7, 7, 7)}


def test_locations_of_every_span_are_counted_once(spark):
    rng = np.random.default_rng(3)
    seen = {("Retail", i): set(rng.choice(30_000, 9_000, replace=False).tolist()) for i in range(8)}
    seen |= {("Mining", i): set(rng.choice(40, 9).tolist()) for i in (2, 5)}
    rows = [(("AAA", "BBB")[x % 2], str(x // 2), "Q", QUARTERS[i], label, None)
            for (label, i), found in seen.items() for x in found for _ in range(1 + (x < 9))]
    facts = spark.createDataFrame(rows, "state string, location_id string, datetyp string, date date, short_names string, sales long")
    found = summaries.locations_in_spans(summaries.location_summaries(facts).checkpoint(), QUARTERS).collect()
    assert len(found) == 2 * 36
    for row in found:
        first, last = QUARTERS.index(row.from_date), QUARTERS.index(row.to_date)
        true = len(set().union(*(seen.get((row.short_names, i), ()) for i in range(first, last + 1))))
        assert abs(row.n_locations - true) <= (max(1, 0.05 * true) if true else 0)


def test_later_fetches_change_no_earlier_day(spark):
    def fetch(location, day, hour, *cells):
        return [("AAA", location, dt.datetime(2018, 5, day, hour), "2016 Annual", code, sales) for code, sales in cells]

    rows = [*fetch("1", 1, 3, ("44", "$5")), *fetch("1", 1, 9, ("44", "$6"), ("45", "n/a")), *fetch("2", 3, 1, ("44", "$10")),
            *fetch("1", 6, 1, ("45", "$1"))]
    schema = "state string, location_id string, fetched_at timestamp_ntz, year string, naics string, total_taxable string"
    expected = {(1, 44, 6, 1), (1, 45, None, 1), (3, 44, 16, 2), (3, 45, None, 1), (6, 44, 10, 1), (6, 45, 1, 1)}
    found = {(r.known_on.day, r.naics, r.sales, r.n_locations) for r in sales_as_known(spark.createDataFrame(rows, schema)).collect()}
    assert found == expected
    later = sales_as_known(spark.createDataFrame([*rows, *fetch("2", 9, 1, ("11", "$3"))], schema))
    assert {(r.known_on.day, r.naics, r.sales, r.n_locations) for r in later.where("known_on < '2018-05-09'").collect()} == expected


def test_absent_quarters_do_not_stretch_the_year(spark):
    facts = spark.createDataFrame([("AAA", "Alder County", "Retail", "Q", day, sales, 0) for day, sales in (
        (dt.date(2016, 1, 1), 1), (dt.date(2016, 10, 1), 2), (dt.date(2017, 10, 1), None), (dt.date(2018, 1, 1), 8))],
        "state string, county_name string, short_names string, datetyp string, date date, sales long, units long")
    assert [tuple(r)[4:] for r in rollups.trailing_year(facts).orderBy("date").collect()] == [
        (1, 1, 1), (2, 3, 2), (None, None, 1), (8, 8, 2)]


def test_unknown_counties_differ_from_totals(spark):
    facts = spark.createDataFrame([("AAA", None, "1", "Retail", 44, 3), ("AAA", "Alder County", "2", None, None, 4)],
                                  "state string, county_name string, location_id string, short_names string, naics int, sales long")
    levels = rollups.totals_at_every_level(facts.withColumns(
        {"datetyp": F.lit("A"), "date": F.lit(QUARTERS[0]), "units": F.lit(1)}))
    assert {(r.county_name, r.sales) for r in levels.where("geo_level = 'county' and industry_level = 'all'").collect()} == {
        (None, 3), ("Alder County", 4)}
    assert {(r.geo_level, r.industry_level) for r in levels.where("sales = 7").collect()} == {("all", "all"), ("state", "all")}
    assert levels.count() == 2 * (1 + 2 + 2) + 2 * (2 + 2 + 2)
