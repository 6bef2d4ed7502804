"""Tests that each job with an equivalent SQL query matches the DuckDB result."""

from importlib import import_module

import pytest

from tests.helpers import assert_same_rows, rows_of, run_sql

MODULES = ("loading", "features", "saved_logistic", "saved_forest", "runs", "backfills")


def _jobs_with_sql():
    for name in MODULES:
        job_module, sql_module = (
            import_module(f"wordsway.plans.{name}{suffix}") for suffix in ("", "_sql")
        )
        for attr_name, sql in vars(sql_module).items():
            job = getattr(job_module, attr_name.lower(), None)
            if attr_name.isupper() and callable(job):
                yield pytest.param(job, sql, id=job.__name__)


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize(("job", "sql"), list(_jobs_with_sql()))
def test_job_matches_sql(spark, request, job, sql, data):
    data_dir = request.getfixturevalue(data)
    result = job(spark, data_dir)
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(rows_of(result), expected.to_pylist())
