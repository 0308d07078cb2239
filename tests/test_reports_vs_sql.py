"""Every report that has DuckDB SQL stating its result equals it, on the regular and the odd tables."""

import pytest

import compare
from chorus import jobs
from chorus.oracles import oracle_queries
from conftest import data_dir

NAMES = sorted(oracle_queries())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    con = compare.duck(folder)
    got = compare.spark_rows(df)
    want = compare.duck_rows(con, oracle_queries()[name], df.columns)
    assert got == want, compare.diff(got, want)
    assert sum(want.values()) > 0
