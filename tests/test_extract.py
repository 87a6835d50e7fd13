"""Extraction from made-up pages: header order, noise, widths and status."""

import datetime as dt

from regional_sales.operators import extract
from regional_sales.plans import ingest

from .pages import ROWS, page

AT = dt.datetime(2018, 5, 31, 6, 0, 0, 123456)


def pages_df(spark, htmls):
    rows = [(i, "XYZ", i, f"{i:04d}", "2", AT, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(
        rows, "page_id long, state string, location_seq long, location_id string, "
              "naics_level string, fetched_at timestamp_ntz, html string")


def test_table_rows_by_header_text(spark):
    reordered = page([(r[0], r[1], r[2], r[4], r[3]) for r in ROWS],
                     header=("Year", "NAICS", "Industry", "<b>Total Taxable</b>", "Units"))
    df = pages_df(spark, [page(ROWS), reordered])
    got = sorted(tuple(r) for r in extract.extract_table(df).collect())
    want = []
    for pid in (0, 1):
        for i, r in enumerate(ROWS):
            want.append((pid, i, r[0], r[1], r[2].replace("&amp;", "&"), r[3], r[4]))
    assert got == sorted(want)


def test_rows_stop_at_first_row_of_other_width(spark):
    # rows of 5, 5, 1 and 5 cells: only the first two are data
    html = page(ROWS, footer=True)
    df = pages_df(spark, [html])
    widths = extract.row_widths(df).collect()[0]
    assert (widths.rows_kept, widths.rows_total) == (2, 4)
    assert extract.extract_table(df).count() == 2


def test_status_of_pages(spark):
    one_row = page(ROWS[:1])
    header_only = page([], footer=False)
    no_records = page([], footer=False, extra="<p>That request does not appear to match any "
                                              "records in the database.</p>")
    no_label = page(ROWS, label=None)
    error = "<html><body><h3>Runtime Error</h3></body></html>"
    df = pages_df(spark, [one_row, header_only, no_records, no_label, error])
    got = [r.status for r in extract.classify_pages(df).orderBy("page_id").collect()]
    assert got == ["ok", "empty", "empty", "error", "error"]
    rows = ingest.ingest_reports(df).collect()
    assert [(r.page_id, r.row_index, r.location_name) for r in rows] == [
        (0, 0, "Unincorporated Alder County")]


def test_label_is_raw_text_up_to_next_tag(spark):
    df = pages_df(spark, [page(ROWS, label=" Mïllbro Heights "), page(ROWS, label=None)])
    got = [tuple(r) for r in extract.extract_field(df).collect()]
    assert got == [(0, "0000", " Mïllbro Heights ")]


def test_options_and_positions(spark):
    opts = "".join(f"<option value='{i}'>{i}</option>" for i in range(68))
    locs = "".join(f"<option value='x'>{i:04d} - Town &amp; {i}</option>" for i in range(3))
    html = f"<html><!-- <option>0000 - hidden</option> --><select>{opts}{locs}</select></html>"
    df = spark.createDataFrame([("XYZ", "https://example.test/a/Report.aspx?J=XYZ", AT, html)],
                               "state string, url string, fetched_at timestamp_ntz, html string")
    got = [tuple(r) for r in extract.extract_options(df).collect()]
    assert got == [("XYZ", 0, "0000"), ("XYZ", 1, "0001"), ("XYZ", 2, "0002"),
                   ("XYZ", 3, "Statewide")]
    pos = [tuple(r) for r in extract.take_positions(df, 68, 70).collect()]
    assert pos == [("XYZ", 68, "0000 - Town & 0"), ("XYZ", 69, "0001 - Town & 1")]
    urls = [r.url for r in ingest.crawl_requests(df).collect()]
    assert urls[0].startswith("https://example.test/a/Results.aspx?Year=2018Q1,2017Q4,2005AN,")
    assert urls[0].endswith("&Sumby=n2&SicNaics=2&Jurisdiction=XYZ&Location=0000"
                            "&Format=HTML&TaxType=45")
    assert "&Location=" not in urls[-1]


def test_audit_statuses(spark):
    requests = spark.createDataFrame([("XYZ", 0, "0000"), ("XYZ", 1, "0001"), ("XYZ", 2, "0002"),
                                      ("XYZ", 3, "0003")],
                                     "state string, location_seq long, location_id string")
    error = "<html><body><h3>Runtime Error</h3></body></html>"
    df = pages_df(spark, [page(ROWS), page([], footer=False), error, error])
    # page 3 is a failed fetch of location 0000, which also has an ok page
    df = df.withColumn("location_id", df.location_id.substr(1, 4))
    from pyspark.sql import functions as F
    df = df.withColumn("location_id", F.when(F.col("page_id") == 3, "0000")
                       .otherwise(F.col("location_id")))
    got = {r.location_id: (r.status, r.n_fetches, r.n_rows)
           for r in ingest.ingest_audit(requests, df).collect()}
    assert got == {"0000": ("ok", 2, 2), "0001": ("empty", 1, 0), "0002": ("error", 1, 0),
                   "0003": ("missing", 0, 0)}


def test_label_id_on_another_element_is_not_an_error(spark):
    html = page(ROWS, label=None, extra='<div id="MainContent_lblLoc">Alder</div>')
    df = pages_df(spark, [html])
    assert [r.status for r in extract.classify_pages(df).collect()] == ["ok"]
    assert extract.extract_field(df).count() == 0
