"""Jobs over large tables move their rows between tasks once, and in parts of even size."""

import datetime as dt

from pyspark.sql import functions as F

from regional_sales import jobs
from regional_sales.operators import history, revisions, rollups
from regional_sales.schemas import FACT_SCHEMA


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def raw_rows(spark):
    rows = [("AAA", "0100", dt.datetime(2020, 1, day), "2019 Annual", "44", f"${day}") for day in (1, 2, 3)]
    return spark.createDataFrame(rows, "state string, location_id string, fetched_at timestamp_ntz, year string, "
                                       "naics string, total_taxable string")


def test_totals_do_not_multiply_the_facts(spark):
    plan = rollups.totals_at_every_level(spark.createDataFrame([], FACT_SCHEMA))._jdf.queryExecution().optimizedPlan()
    assert "Expand" not in plan.toString()


def test_revised_figures_meet_once(spark):
    found = revisions.revised_figures(raw_rows(spark))
    assert exchanges(found) == 1
    assert sorted((row.old_sales, row.new_sales) for row in found.collect()) == [(1, 2), (2, 3)]


def test_figures_as_known_meet_once(spark):
    found = history.sales_as_known(raw_rows(spark))
    assert exchanges(found) == 1
    assert sorted((row.known_on.day, row.sales) for row in found.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_facts_of_one_file_are_written_in_parts(spark, sf0001):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"       # of parts as small as these
    spark.conf.set(merging, "false")
    try:
        files = jobs.clean_sales_facts(spark, sf0001).select(F.input_file_name()).distinct().count()
    finally:
        spark.conf.unset(merging)
    assert files > 3
