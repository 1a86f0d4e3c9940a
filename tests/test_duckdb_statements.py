"""Every job that has a DuckDB statement returns the same rows as the statement."""

import os

import pytest

from compare import assert_same_rows
from wordloom import plans
from wordloom.plans import corpus, insights, records, reports
from wordloom.streaming import incremental, jobs

JOBS = {name: getattr(mod, name) for mod in (corpus, insights, records, reports, incremental, jobs) for name in dir(mod)
        if name in plans.duckdb_sql_names()}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_duckdb_sql(spark, sf_dir, name):
    assert_same_rows(JOBS[name](spark, sf_dir), plans.duckdb_sql(name), sf_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_duckdb_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(JOBS[name](spark, odd), plans.duckdb_sql(name), odd)
