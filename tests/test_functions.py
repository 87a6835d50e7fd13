"""Column functions on small hand-made values, odd ones included."""

import datetime as dt

import pytest

from regional_sales.functions import amounts, chart, names, periods
from regional_sales.operators.reshape import column_name


def values(spark, data, expr, schema="v string"):
    return [r[0] for r in spark.createDataFrame([(x,) for x in data], schema)
            .select(expr).collect()]


def test_parse_amount(spark):
    data = ["$1,234", "-$1,234", "1,234", " $5 ", "D", "", "n/a", "$ -", "$1,2O4", None,
            "99999999999999999999"]
    got = values(spark, data, amounts.parse_amount("v"))
    assert got == [1234, -1234, 1234, 5, None, None, None, None, None, None, None]


def test_parse_amount_strict_fails_on_malformed(spark):
    df = spark.createDataFrame([("n/a",)], "v string")
    with pytest.raises(Exception, match="malformed amount"):
        df.select(amounts.parse_amount("v", strict=True)).collect()
    assert values(spark, [None, "$7"], amounts.parse_amount("v", strict=True)) == [None, 7]


def test_fill_suppressed_and_flag(spark):
    data = ["D", " D ", "d", "$12", "n/a", None]
    assert values(spark, data, amounts.fill_suppressed("v")) == [0, 0, None, 12, None, None]
    assert values(spark, data, amounts.is_suppressed("v")) == [True, True, False, False, False, False]


def test_period_grain_and_start(spark):
    data = ["2005 Quarter 3", "2005 Quarter 1", "2005 Annual", "2016 Annual (Preliminary)",
            "2005 Quarter 5", "2005 quarter 1", "2005 Quarter 1 ", " 2005 Annual", "05 Annual", None]
    assert values(spark, data, periods.period_grain("v")) == [
        "Q", "Q", "A", "A", None, None, None, None, None, None]
    d = dt.date
    assert values(spark, data, periods.period_start("v")) == [
        d(2005, 7, 1), d(2005, 1, 1), d(2005, 1, 1), d(2016, 1, 1), None, None, None, None, None,
        None]


def test_short_dates_pivot_at_68(spark):
    got = values(spark, ["01/01/95", "01/01/68", "01/01/69", "10/01/17", "junk", None],
                 periods.parse_short_date("v"))
    d = dt.date
    assert got == [d(1995, 1, 1), d(2068, 1, 1), d(1969, 1, 1), d(2017, 10, 1), None, None]


def test_format_period(spark):
    df = spark.createDataFrame([(dt.date(2005, 1, 1),), (dt.date(2017, 10, 1),)], "d date")
    rows = df.select(periods.format_period("d"), periods.format_period("d", "yyyy")).collect()
    assert [tuple(r) for r in rows] == [("01/01/05", "2005"), ("10/01/17", "2017")]


def test_parse_code(spark):
    assert values(spark, [" 44", "44 ", "98", "4a", "", None, "0100"], names.parse_code("v")) == [
        44, 44, 98, None, None, None, 100]


def test_markers_are_case_sensitive(spark):
    data = ["Unincorporated Alder County", "Mill unincorporated", "Statewide",
            "Unincorporated Åsa Côte County"]
    assert values(spark, data, names.is_parent_marker("v")) == [True, False, False, True]
    assert values(spark, data, names.parent_name("v")) == [
        "Alder County", None, None, "Åsa Côte County"]


def test_clean_location_name(spark):
    assert values(spark, ["Rosulton/span>", "A/span>B/span>", "Plain"],
                  names.clean_location_name("v")) == ["Rosulton", "AB", "Plain"]


def test_recode_passes_unknown_names(spark):
    mapping = {"Banking and Insurance": "FIRE", "Property Leasing": "FIRE"}
    got = values(spark, ["Banking and Insurance", "Property Leasing", "Other", None],
                 names.recode("v", mapping))
    assert got == ["FIRE", "FIRE", "Other", None]


def test_scaled_label_rounds_halves_up(spark):
    df = spark.createDataFrame([(2_500_000_000, "A"), (-2_500_000_000, "B"), (400_000_000, "C"),
                                (28_400_000_000, "Retail"), (-2_600_000_000, "D"), (0, "E")],
                               "y long, s string")
    got = [r[0] for r in df.select(chart.scaled_label("y", "s")).collect()]
    assert got == ["A $3B", "B $-2B", "C $0B", "Retail $28B", "D $-3B", "E $0B"]


def test_cell_value(spark):
    assert values(spark, ["", " ", None, "123", "123.0", "-5", "x"], chart.cell_value("v")) == [
        0, 0, 0, 123, 123, -5, None]


def test_column_names_of_labels(spark):
    assert column_name("Fin., Ins. & Property") == "fin_ins_property"
    assert column_name("Agri. and Timber") == "agri_and_timber"
    assert column_name("Support Svcs.") == "support_svcs"
    got = values(spark, ["Fin., Ins. & Property", "Media & Data"], names.snake_label("v"))
    assert got == ["fin_ins_property", "media_data"]
