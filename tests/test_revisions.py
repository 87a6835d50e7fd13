"""Totals, revisions, growth and strict cleaning on rows made up for these tests."""

import datetime as dt

import pytest

from regional_sales import jobs
from regional_sales.functions.chart import axis_label
from regional_sales.operators.revisions import revised_figures, statewide_gaps
from regional_sales.operators.rollups import annual_growth
from regional_sales.plans.facts import typed_facts

ROW = "state string, location_id string, fetched_at timestamp_ntz, year string, naics string, total_taxable string"
MAY, JUNE, JULY = (dt.datetime(2018, month, 1) for month in (5, 6, 7))
YEAR = dt.date(2016, 1, 1)


def test_revisions_show_changed_added_and_removed_figures(spark):
    rows = spark.createDataFrame([
        ("AAA", "0100", MAY, "2016 Annual", "44", "$10"), ("AAA", "0100", MAY, "2016 Annual", "45", "$5"),
        ("AAA", "0100", JUNE, "2016 Annual (Preliminary)", "44", "$12"), ("AAA", "0100", JUNE, "2016 Annual", "11", "D"),
        ("AAA", "0100", JULY, "bad", "44", "$12"), ("AAA", "0200", MAY, "2016 Annual", "44", "$1")], ROW)
    found = {(r.fetched_at, r.previous_fetched_at, r.naics, r.old_sales, r.new_sales)
             for r in revised_figures(rows).collect()}
    assert found == {(JUNE, MAY, 44, 10, 12), (JUNE, MAY, 45, 5, None), (JUNE, MAY, 11, None, 0),
                     (JULY, JUNE, 44, 12, None), (JULY, JUNE, 11, 0, None)}


def test_published_totals_stand_beside_the_sum_of_locations(spark):
    rows = spark.createDataFrame([
        ("AAA", "Statewide", MAY, "2016 Annual", "44", "$10"), ("AAA", "0100", MAY, "2016 Annual", "44", "$7"),
        ("AAA", "0200", MAY, "2016 Annual", "44", "D"), ("AAA", "0200", MAY, "2016 Annual", "98", "$3"),
        ("BBB", "0100", MAY, "2016 Annual", "44", "$7")], ROW)
    assert sorted(map(tuple, statewide_gaps(rows).collect())) == [
        ("AAA", "A", YEAR, 44, 10, 7, 1, 3), ("AAA", "A", YEAR, 98, None, 3, 0, None)]


def test_growth_needs_the_year_before(spark):
    rows = spark.createDataFrame([("AAA", "Alder County", "Retail", dt.date(y, 1, 1), s) for y, s in (
        (2010, 100), (2011, 125), (2013, 9), (2014, 0), (2015, 4))],
        "state string, county_name string, short_names string, date date, sales long")
    assert [(r.previous_sales, r.change, r.growth) for r in annual_growth(rows).orderBy("date").collect()] == [
        (None, None, None), (100, 25, 0.25), (None, None, None), (9, -9, -1.0), (0, 4, None)]


def test_axis_labels_lose_no_digit(spark):
    cases = {50000000: "$0.05B", 12000000000: "$12B", 1234567890123: "$1234.567890123B", 1: "$0.000000001B", 0: "$0B",
             -50000000: "$-0.05B", 10 ** 10: "$10B"}
    got = spark.createDataFrame([(v,) for v in cases], "v long").select("v", axis_label("v")).collect()
    assert dict(map(tuple, got)) == cases


@pytest.mark.parametrize("column", ["year", "naics", "total_taxable", "units"])
def test_strict_cleaning_stops_at_an_unreadable_cell(spark, column):
    cells = {"year": "2016 Annual", "naics": "44", "total_taxable": "$1", "units": "1", "state": "AAA", "naicstyp": "2",
             "location_id": "0100", "location_name": "Town"}
    frame = spark.createDataFrame([cells, cells | {column: "n/a"}])
    assert typed_facts(frame).count() == 2
    with pytest.raises(Exception, match="unreadable or missing"):
        typed_facts(frame, strict=True).collect()


def test_resumed_ingest_lands_each_location_once(spark, sf0001):
    from regional_sales.schemas import PAGE_ROW_SCHEMA
    from regional_sales.sources.slices import read_slices
    from regional_sales.tables import job_dir
    for _ in range(2):
        rows = jobs.resume_ingest(spark, sf0001)
    landed = read_slices(spark, job_dir(spark, "resume_ingest", sf0001) + "/slices", PAGE_ROW_SCHEMA)
    assert landed.count() == rows.count() and not landed.exceptAll(rows).count()


def test_strict_facts_are_the_readable_rows(spark, sf0001):
    strict = jobs.strict_sales_facts(spark, sf0001)
    usual = jobs.clean_sales_facts(spark, sf0001).dropna(subset=["datetyp", "date", "naics", "sales", "units"])
    assert strict.count() == usual.count() and not strict.exceptAll(usual).count()
