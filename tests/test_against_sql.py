"""Every job that has reference SQL returns exactly the rows the SQL states."""

import pytest

from regional_sales import jobs
from regional_sales.reference_sql import ORACLE_SQL

from .compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, data_dir, ORACLE_SQL[name])
