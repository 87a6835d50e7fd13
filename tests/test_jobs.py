"""Whole jobs over the sf0.01 tables: consistency between related outputs."""

from pyspark.sql import functions as F

from regional_sales import jobs
from regional_sales.tables import job_dir, latest_version


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_matrix_export_reads_back_unchanged(spark, sf001):
    matrix = jobs.industry_matrix(spark, sf001)
    back = jobs.read_export(spark, sf001)
    assert back.columns == matrix.columns
    assert len(matrix.columns) == 3 + 19
    assert same(matrix, back)


def test_pivot_cells_are_the_label_rollup(spark, sf001):
    wide = jobs.pivot_wide(spark, sf001)
    ids = ["state", "date", "county_name"]
    long = (wide.unpivot(ids, [c for c in wide.columns if c not in ids], "col", "sales")
            .where(F.col("sales").isNotNull()))
    rollup = jobs.county_group_annual(spark, sf001)
    snake = rollup.select(*ids, reshape_col("short_names").alias("col"), "sales").where(
        F.col("sales").isNotNull())
    assert same(long, snake)
    assert wide.where(F.col("county_name") == "Statewide").count() == 0


def reshape_col(c):
    from regional_sales.functions.names import snake_label
    return snake_label(c)


def test_statewide_bars_sum_their_counties(spark, sf001):
    s = jobs.stacked_series(spark, sf001)
    total = s.where(F.col("county") == "Statewide").groupBy("state", "date", "series").agg(
        F.sum("y").alias("t"))
    parts = s.where(F.col("county") != "Statewide").groupBy("state", "date", "series").agg(
        F.sum("y").alias("t"))
    assert same(total, parts)
    labels = {r.series: r.series_idx for r in s.select("series", "series_idx").distinct().collect()}
    assert [labels[k] for k in sorted(labels)] == list(range(len(labels)))


def test_refresh_writes_every_export(spark, sf001):
    out = jobs.refresh_sales_reports(spark, sf001)
    assert same(out, jobs.stacked_series(spark, sf001))
    folder = job_dir(spark, "refresh_sales_reports", sf001)
    assert latest_version(spark, f"{folder}/facts")
    for name in ["county_industry_quarterly", "county_industry_annual", "county_quarterly",
                 "county_annual", "state_annual", "state_quarterly", "state_industry_annual",
                 "industry_matrix"]:
        assert latest_version(spark, f"{folder}/{name}"), name
    # a rerun replaces the exports rather than adding to them
    jobs.refresh_sales_reports(spark, sf001)
    from regional_sales.schemas import COUNTY_ROLLUP_SCHEMA
    from regional_sales.sources.exports import read_export
    back = read_export(spark, f"{folder}/county_annual", COUNTY_ROLLUP_SCHEMA)
    assert same(back, jobs.county_annual(spark, sf001))


def test_requests_use_the_results_address(spark, sf001):
    urls = [r.url for r in jobs.request_manifest(spark, sf001).collect()]
    assert all(u.startswith("https://reports.revenue-stats.example/TaxableSales/Results.aspx?Year="
                            "2018Q1,2017Q4,2005AN,2005Q1") for u in urls)
    periods = jobs.request_manifest(spark, sf001).select("periods").distinct().collect()
    assert len(periods) == 1 and len(periods[0][0].split(",")) == 62


def test_reconcile_quarters_never_make_years(spark, sf001):
    r = jobs.reconcile_totals(spark, sf001)
    assert r.where("quarter_gap != annual_sales - quarterly_sales").count() == 0
    assert r.where("industry_sales > annual_sales").count() == 0


def test_quarantine_and_readable_facts_split_the_rows(spark, sf001):
    bad = jobs.quarantine_bad_rows(spark, sf001)
    facts = spark.read.parquet(latest_version(spark, job_dir(spark, "quarantine_bad_rows", sf001) + "/facts"))
    all_facts = jobs.clean_sales_facts(spark, sf001)
    bad_rows = bad.where(F.col("location_id") != "Statewide").count()
    assert facts.count() + bad_rows == all_facts.count()
