"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from strewnfield import jobs
from strewnfield.plans import sql
from tests.helpers import assert_same_rows, duck_rows, rows_of

JOBS = sql.available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    table_dir = os.path.join(data_root, folder)
    got = rows_of(getattr(jobs, name)(spark, table_dir))
    want = duck_rows(table_dir, sql.statement(name))
    assert_same_rows(got, want)
