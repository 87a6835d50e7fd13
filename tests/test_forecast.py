"""Forecasts on series made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regional_sales.operators.forecast import forecast_sales

SCHEMA = "short_names string, date date, sales long"


def forecasts(spark, rows):
    facts = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"state": F.lit("AAA"), "county_name": F.lit("Alder County"), "datetyp": F.lit("Q"), "units": F.lit(1)})
    return {(r.short_names, r.date): (r.sales, r.forecast) for r in forecast_sales(facts).collect()}


def test_forecasts_follow_growth_and_never_look_ahead(spark):
    rows = [("Retail", dt.date(y, 3 * q + 1, 1), round(1000 * (q + 1) * 1.1 ** (y - 2010))) for y in range(2010, 2017) for q in range(4)]
    rows += [("Mining", dt.date(2016, 1, 1), 70), ("Mining", dt.date(2016, 4, 1), None)]
    found = forecasts(spark, rows)
    assert len(found) == 16 + 1 + 2 * 4
    for (label, date), (sales, forecast) in found.items():
        if label == "Retail":
            expected = 1000 * (date.month // 3 + 1) * 1.1 ** (date.year - 2010)
            assert forecast == pytest.approx(expected, rel=0.01) and (sales is None) == (date.year == 2017)
    assert found["Mining", dt.date(2016, 1, 1)] == (70, None)            # nothing known before that year
    assert found["Mining", dt.date(2017, 7, 1)] == (None, 70)            # no such quarter: the last figure
    changed = forecasts(spark, [(*row[:2], row[2] and row[2] * (5 if row[1].year == 2016 else 1)) for row in rows])
    assert all(changed[key][1] == found[key][1] for key in found if key[1].year < 2017)


def test_no_facts_give_no_forecasts(spark):
    assert not forecasts(spark, [("Retail", dt.date(2016, 1, 1), None)])
