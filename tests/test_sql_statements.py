"""Every deterministic job equals its plain-SQL statement over the same tables."""

import pytest

from bazaarlens import sql
from bazaarlens.plans import jobs

from .compare import diff
from .conftest import sample_dir


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(spark, name, sample):
    data = sample_dir(sample)
    problems = diff(getattr(jobs, name)(spark, data), data, sql.statement(name))
    assert not problems, problems
