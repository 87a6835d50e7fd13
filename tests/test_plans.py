"""Physical plans of the main jobs: the shape that holds at scale."""

from regional_sales import jobs


def plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_rollup_plan(spark, sf001):
    text = plan(jobs.county_annual(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "SortMergeJoin" not in text and "CartesianProduct" not in text
    assert "BroadcastHashJoin" in text
    scan = [line for line in text.split("\n") if "FileScan parquet" in line
            and "report_slices" in line][0]
    assert "location_id" in scan and "Statewide" in scan        # filter reaches the scan
    for unused in ("slice_file", "industry", "row_index"):       # and so does pruning
        assert unused not in scan.split("ReadSchema")[-1], unused


def test_chart_plan_has_no_cross_product(spark, sf001):
    text = plan(jobs.stacked_series(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin", "EvalPython"):
        assert node not in text, node


def test_extraction_is_narrow(spark, sf001):
    text = plan(jobs.extract_table(spark, sf001))
    assert "Exchange" not in text and "EvalPython" not in text
