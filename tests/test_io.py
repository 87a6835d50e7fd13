"""Slices and exports written and read back: nothing lost, text unchanged."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from regional_sales.operators import reshape
from regional_sales.schemas import PAGE_SCHEMA, SLICE_SCHEMA
from regional_sales.sources import exports, slices
from regional_sales.sources.pages import read_html_files, read_indexed_html_files, save_html_files

AT = dt.datetime(2018, 5, 17, 6, 34, 57, 845095)

# made-up landed rows with the kinds of text that CSV tends to damage
ODD_ROWS = [
    ("s/1.csv", 0, "2005 Annual", " 44", "Storefront, \"Main\" & Co", "1,234", "$1,234,567",
     "Mïllbro/span>", "0100", "2", 0, "AAA", AT),
    ("s/1.csv", 1, "2005 Quarter 1", "45 ", "", "D", " D ", "Aldün Landing/span>", "0007", "2", 1,
     "AAA", AT),
    ("s/1.csv", 2, "2016 Annual (Preliminary)", "98", None, None, "-$12", "x" * 5000, "0008", "2",
     2, "AAA", AT),
    ("s/1.csv", 3, "2005 Annual", "11", "line one\nline two", "3", "$ -", "Statewide/span>",
     "Statewide", "2", 3, "AAA", AT),
]


def _folder():
    return tempfile.mkdtemp(prefix="slices-", dir="/tmp")


def test_slices_round_trip_bounded_files(spark):
    rows = ODD_ROWS + [("s/2.csv", i, "2005 Annual", "44", "i", "1", "$1", "Town/span>",
                        f"{i:04d}", "2", 10 + i, "BBB", AT) for i in range(3)]
    df = spark.createDataFrame(rows, SLICE_SCHEMA).coalesce(1)
    out = _folder() + "/slices"
    slices.write_slices(df, out, max_rows=3)
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 3  # 7 rows at most 3 per file: the partial file is written too
    back = slices.read_slices(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_slices_bind_by_header_name(spark):
    df = spark.createDataFrame(ODD_ROWS, SLICE_SCHEMA)
    out = _folder()
    names = [f.name for f in SLICE_SCHEMA.fields]
    slices.write_slices(df.limit(2), out + "/a")
    slices.write_slices(df.select(*reversed(names)), out + "/b")
    back = slices.read_slices(spark, out)
    assert back.count() == 2 + len(ODD_ROWS)
    assert sorted(map(tuple, back.where(F.col("row_index") >= 2).collect())) == sorted(
        r for r in ODD_ROWS if r[1] >= 2) * 1


def test_slice_columns_are_not_looked_up_in_every_row(spark):
    out = _folder()
    slices.write_slices(spark.createDataFrame(ODD_ROWS, SLICE_SCHEMA), out)
    assert "array_position" not in slices.read_slices(spark, out)._jdf.queryExecution().optimizedPlan().toString()


def test_slices_keep_cells_of_several_megabytes(spark):
    out = _folder()
    row = ODD_ROWS[0][:4] + ("long, \"quoted\" cell\n" * 150_000,) + ODD_ROWS[0][5:]   # made up for this test
    slices.write_slices(spark.createDataFrame([row], SLICE_SCHEMA), out + "/a")
    assert [tuple(r) for r in slices.read_slices(spark, out).collect()] == [row]


def test_slices_fail_on_foreign_header(spark):
    out = _folder()
    spark.createDataFrame([("a", "b")], "x string, y string").write.csv(out + "/x", header=True)
    with pytest.raises(Exception, match="does not match"):
        slices.read_slices(spark, out).collect()


def test_export_round_trip_keeps_nulls_and_labels(spark):
    out = _folder()
    df = spark.createDataFrame([("AAA", "01/01/05", "Alder County", 5, None),
                                ("AAA", "01/01/05", "Statewide", None, -7)],
                               "state string, year string, county string, a long, b long")
    labels = ["Fin., Ins. & Property", "Ag. and Forestry"]
    matrix = df.withColumnsRenamed({"a": reshape.column_name(labels[0]),
                                    "b": reshape.column_name(labels[1])})
    folder = exports.write_export(matrix, out + "/m", ["year", "county"],
                                  headers={reshape.column_name(v): v for v in labels})
    header = open(glob.glob(folder + "/*.csv")[0], encoding="utf-8").readline().strip()
    assert header == 'state,year,county,"Fin., Ins. & Property",Ag. and Forestry'
    back = exports.read_wide_export(spark, out + "/m", ["state", "year", "county"])
    assert back.columns == matrix.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, matrix.collect()), key=str)
    # a second write replaces the first
    exports.write_export(matrix.limit(1), out + "/m", ["year"])
    assert exports.read_wide_export(spark, out + "/m", ["state", "year", "county"]).count() == 1


def test_a_failed_export_leaves_the_last_one_readable(spark):
    out = _folder()
    df = spark.createDataFrame([("0100", 12)], "id string, v long")
    exports.write_export(df, out)
    with pytest.raises(Exception, match="on purpose"):
        exports.write_export(df.withColumn("v", F.raise_error(F.lit("stopped on purpose")).cast("long")), out)
    assert [tuple(r) for r in exports.read_export(spark, out, df.schema).collect()] == [("0100", 12)]


@pytest.mark.parametrize("damage", ["s/1.csv,5,2005 Annual,44,i", ",".join("x" * 14)])
def test_a_damaged_slice_row_stops_the_read(spark, damage):
    out = _folder()
    slices.write_slices(spark.createDataFrame(ODD_ROWS, SLICE_SCHEMA).coalesce(1), out, mode="append")
    assert slices.read_slices(spark, out).count() == len(ODD_ROWS)
    with open(glob.glob(out + "/*.csv")[0], encoding="utf-8") as whole, open(out + "/cut.csv", "w", encoding="utf-8") as file:
        file.write(whole.read() + damage + "\n")          # too few or too many cells, on purpose
    with pytest.raises(Exception, match="damaged row"):
        slices.read_slices(spark, out).collect()


def test_long_export_keeps_leading_zeros(spark):
    out = _folder()
    df = spark.createDataFrame([("0100", dt.date(2005, 1, 1), 12)], "id string, date date, v long")
    exports.write_export(df, out, ["id"])
    back = exports.read_export(spark, out, df.schema)
    assert [tuple(r) for r in back.collect()] == [("0100", dt.date(2005, 1, 1), 12)]


def test_html_files_give_their_pages_back(spark):
    out = _folder()
    rows = [(1, "AAA", 0, "0100", "2", AT, "<p>Mïllbro</p>\n<p> x </p>"), (1, "AAA", 0, "0100", "2", AT, "<p>again</p>"),
            (2, "AAA", 1, "Statewide", "2", AT, "x" * 100_000)]   # made-up pages
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    pages.write.partitionBy(*PAGE_SCHEMA.names[:-1]).option("maxRecordsPerFile", 1).text(out + "/pages")
    back = read_html_files(spark, out + "/pages")
    assert sorted((*r[:-1], r.html.removesuffix("\n")) for r in back.collect()) == sorted(rows)


def test_saved_html_files_lie_one_folder_deep_and_give_their_pages_back(spark):
    out = _folder()
    later = AT + dt.timedelta(microseconds=1)
    rows = [(1, "AAA", 0, "0100", "2", AT, "<p>Mïllbro</p>\n<p> x </p>"), (1, "AAA", 0, "0100", "2", AT, "<p>again</p>"),
            (1, "AAA", 0, "0100", "2", later, "<p>again</p>"), (None, None, 1, "", "a/b=c", None, "x"),
            (None, "", 1, None, "a/b=c", None, "y")]   # made-up pages
    save_html_files(spark.createDataFrame(rows, PAGE_SCHEMA), out + "/pages")
    assert len(glob.glob(out + "/pages/files/page=*/*.txt")) == len(rows)
    back = read_indexed_html_files(spark, out + "/pages")
    assert sorted(((*r[:-1], r.html.removesuffix("\n")) for r in back.collect()), key=str) == sorted(rows, key=str)
