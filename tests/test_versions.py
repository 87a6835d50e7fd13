"""Stored fact versions and undeclared report columns, on facts and pages made up for these tests."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from regional_sales.operators import extract, versions
from regional_sales.plans.facts import merge_crawls
from regional_sales.plans.ingest import land_all_columns
from regional_sales.schemas import PAGE_ROW_SCHEMA, SLICE_SCHEMA

from .pages import page

NUMBERS = itertools.count()
FACTS = [(i, state, f"Town {i}", f"{i % 4:04}", "Alder County", "A", dt.date(2016, 1, 1), 2, 44, 10 * i, None, "Retail", False)
         for state in ("AAA", "BBB", "CCC") for i in range(12)]


@pytest.fixture
def store(spark, scratch):
    def write(rows):
        folder = f"{scratch}/version-{next(NUMBERS)}"
        versions.write_version(spark.createDataFrame(rows, versions.VERSION_SCHEMA), folder)
        return folder
    return write


def test_versions_differ_by_added_removed_and_changed_facts(spark, store):
    county, sales = list(FACTS[3]), list(FACTS[5])
    county[4], sales[9] = None, None
    changed = [*FACTS[:3], tuple(county), FACTS[4], tuple(sales), *FACTS[7:], (99, *FACTS[0][1:])]
    old, new = store(FACTS), store(changed[::-1])
    expected = {("AAA", "0003", 3, "changed", 30, 30), ("AAA", "0001", 5, "changed", 50, None),
                ("AAA", "0002", 6, "removed", 60, None), ("AAA", "0000", 99, "added", None, 0)}
    assert set(map(tuple, versions.diff_versions(spark, old, new).collect())) == expected
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert set(map(tuple, versions.diff_versions(spark, new, old).collect())) == {
        (*key, turned[change], after, before) for *key, change, before, after in expected}
    assert not versions.diff_versions(spark, old, store(FACTS[::-1])).count()


def test_equal_parts_are_not_read(spark, store):
    old, new = store(FACTS), store([*FACTS[:-1], (*FACTS[-1][:9], 7, *FACTS[-1][10:])])
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(old).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in (old, new):
        for found in files.globStatus(path(f"{folder}/facts/part=[AB]*/*.parquet")):
            damaged = files.create(found.getPath(), True)       # on purpose: no reader accepts such a file
            damaged.writeBytes("no table")
            damaged.close()
    assert [tuple(r) for r in versions.diff_versions(spark, old, new).collect()] == [("CCC", "0003", 11, "changed", 110, 7)]
    with pytest.raises(Exception, match="(?i)parquet"):
        versions.read_parts(spark, old).groupBy().agg(F.sum("sales")).collect()


def test_merged_rows_are_shuffled_once_for_a_version(spark):
    def landed(location, row_index, day):
        return ("s/1.csv", row_index, "2005 Annual", "44", "i", "1", "$1", "Town", location, "2", 0, "AAA", dt.datetime(2018, 5, day))

    slices = spark.createDataFrame([landed("0100", 0, 1), landed("0100", 0, 1), landed("0100", 1, 2), landed("0200", 0, 1),
                                    landed("0200", 0, 1), landed(None, 0, 1)], SLICE_SCHEMA)
    pages = spark.createDataFrame([], PAGE_ROW_SCHEMA)
    merged = merge_crawls(*(x.withColumn("part", versions.part_name()) for x in (slices, pages)), gather=("part",))
    assert sorted(map(tuple, merged.drop("part").collect())) == sorted(map(tuple, merge_crawls(slices, pages).collect()))
    assert merged.count() == 2
    plan = merged.repartition("part")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_undeclared_columns_are_kept(spark, scratch):
    rows = [("2005 Annual", "44", "a &amp; b", "<b>7</b>", " x ")]
    pages = spark.createDataFrame([
        (1, "AAA", 0, "0100", "2", page(rows, header=(" Year ", "NAICS", "New &amp; Old", "Filers", "filers"))),
        (2, "AAA", 1, "0200", "2", page(rows, header=("Year", "Twice", "NAICS", "Units", "Twice"))),
        (3, "AAA", 2, "0300", "2", page(rows)), (4, "AAA", 2, "0300", "2", "Runtime Error")],
        "page_id long, state string, location_seq long, location_id string, naics_level string, html string")
    landed = land_all_columns(pages.withColumn("fetched_at", F.lit("2018-05-01").cast("timestamp_ntz")),
                              f"{scratch}/columns-{next(NUMBERS)}")
    assert {(r.page_id, r.year, r.naics, r.units) for r in landed.collect()} == {
        (1, "2005 Annual", "44", None), (2, "2005 Annual", "a & b", "7"), (3, "2005 Annual", "44", "7")}
    cells = extract.undeclared_cells(landed, "others", ["page_id", "row_index"])
    assert set(map(tuple, cells.collect())) == {(1, 0, "New & Old", "a & b"), (1, 0, "Filers", "7"), (1, 0, "filers", " x "),
                                                (2, 0, "Twice", " x ")}
