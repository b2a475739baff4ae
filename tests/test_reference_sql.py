"""Every job with reference SQL returns exactly the rows DuckDB computes."""

import os

import pytest

from claimlens.plans.catalog import JOBS, reference_sql, reference_sql_names
from tests.compare import diff_rows, duck_rows, duckdb_tables, spark_rows

NAMES = reference_sql_names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duckdb_tables(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, duck, name):
    got = spark_rows(JOBS[name](spark, folder))
    expected = duck_rows(duck, reference_sql(name))
    assert diff_rows(got, expected) == ""
