"""Crawl runs and overdue locations on streams that stop, restart and get late rows, all made up for these tests."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from regional_sales import jobs
from regional_sales.streaming import crawls

from .pages import ROWS, page

START = dt.datetime(2018, 5, 1)
NUMBERS = itertools.count()


def at(**since):
    return START + dt.timedelta(**since)


@pytest.fixture
def folder(scratch):
    return f"{scratch}/crawl-{next(NUMBERS)}"


def test_a_late_page_joins_two_runs(spark, folder):
    schema = "page_id long, state string, location_id string, fetched_at timestamp_ntz, html string"

    def fetch(*times, html=page(ROWS)):
        rows = [(next(NUMBERS), "AAA", "0100", time, html) for time in times]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/pages")
        pages = spark.readStream.schema(schema).parquet(f"{folder}/pages")
        crawls.start_run_stream(pages, f"{folder}/runs", f"{folder}/checkpoint").awaitTermination()
        return sorted(tuple(r)[1:] for r in crawls.read_runs(spark, f"{folder}/runs").collect())

    assert fetch(at(), at(), at(minutes=5), at(minutes=13)) == [
        (at(), at(), 2, 0), (at(minutes=5), at(minutes=5), 1, 0), (at(minutes=13), at(minutes=13), 1, 0)]
    assert fetch(at(days=99)) == [(at(), at(), 2, 0), (at(minutes=5), at(minutes=5), 1, 0),
                                  (at(minutes=13), at(minutes=13), 1, 0), (at(days=99), at(days=99), 1, 0)]
    assert fetch(at(minutes=9), html="Runtime Error") == [
        (at(), at(), 2, 0), (at(minutes=5), at(minutes=13), 3, 1), (at(days=99), at(days=99), 1, 0)]


def test_alerts_come_once_and_late_fetches_withdraw_them(spark, folder):
    schema = "state string, location_id string, fetched_at timestamp_ntz, n_rows long"

    def arrive(*rows):
        spark.createDataFrame([("AAA", *row) for row in rows], schema).write.mode("append").parquet(f"{folder}/in")
        arrivals = spark.readStream.schema(schema).parquet(f"{folder}/in")
        crawls.start_overdue_stream(arrivals, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
        return {(r.location_id, (r.last_fetched_at - START).days) for r in crawls.open_alerts(spark, f"{folder}/out").collect()}

    assert arrive(("1", at(), 5), ("1", at(), 5), ("2", at(), 1), ("2", at(days=21), 1), ("3", at(days=1), 1)) == {("1", 0)}
    assert arrive(("9", at(days=22), 0)) == {("1", 0), ("3", 1)}                  # an empty page only moves the time
    assert arrive(("3", at(days=5), 0), ("1", at(days=30), 1)) == {("1", 0), ("3", 1)}
    assert arrive(("3", at(days=10), 1)) == {("1", 0)}
    news = spark.read.parquet(f"{folder}/out/alerts").select("batch", "location_id", "change")
    assert sorted(map(tuple, news.collect())) == [(0, "1", 1), (1, "3", 1), (3, "3", -1)]


def test_a_replaced_table_file_starts_its_stream_anew(spark, folder, sf0001):
    from regional_sales.schemas import SLICE_SCHEMA
    files = spark._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    path = spark._jvm.org.apache.hadoop.fs.Path
    rows = spark.read.schema(SLICE_SCHEMA).parquet(f"{sf0001}/report_slices.parquet")
    for name in ("sector_pages", "sector_labels"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    for part in (rows.where("row_index < 3"), rows):
        written = f"{folder}/next-{next(NUMBERS)}"
        part.coalesce(1).write.parquet(written)
        file = files.globStatus(path(f"{written}/*.parquet"))[0].getPath()
        files.delete(path(f"{folder}/report_slices.parquet"), False)
        files.rename(file, path(f"{folder}/report_slices.parquet"))
        streamed = jobs.stream_slice_facts(spark, folder)
        assert streamed.count() == part.where(F.col("location_id") != "Statewide").count()
