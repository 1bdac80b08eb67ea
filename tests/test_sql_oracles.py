"""Each job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import oracle
import pytest

from changeaudit import jobs, sql

NAMES = sql.names()
# Sums of many amounts differ in their last digits with the order of addition.
DIGITS = {"quote_value_changes": 5}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, name):
    con = oracle.duck(folder)
    got = oracle.rows_of_spark(getattr(jobs, name)(spark, folder), DIGITS.get(name, 9))
    want = oracle.rows_of_sql(con, sql.load(name), DIGITS.get(name, 9))
    assert not oracle.diff(got, want), oracle.diff(got, want)
