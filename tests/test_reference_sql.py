"""Every job that has reference SQL returns the same rows as DuckDB running it,
on the regular tables and on the small tables with nulls and repeated keys."""

import pytest

from cardlens.plans import jobs
from cardlens.plans.reference import reference_sql
from tests.compare import assert_same, duck

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, name, which, request):
    tables_dir = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, tables_dir)
    expected = duck(SQL[name], tables_dir)
    assert_same(got, expected)
