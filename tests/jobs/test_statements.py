"""Every job with a reference SQL query returns the same rows as that query."""

import pytest

from separatrix.cli import discover_jobs
from separatrix.plans.statements import read_job_sql
from tests.compare import assert_rows_equal

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if read_job_sql(job)
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, tables, job):
    expected = tables.sql(read_job_sql(job))
    assert len(expected) > 0
    assert_rows_equal(job(spark, tables.dir), expected)
