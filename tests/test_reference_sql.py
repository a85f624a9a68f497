"""Every job that has reference SQL returns exactly the rows DuckDB computes
from the same tables, on the small scale and on the odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from starloom.plans import jobs, reports
from starloom.plans.reference_sql import reference_sql
from tests.compare import normalise, same_rows

SQL = reference_sql()


def job(name):
    return getattr(reports, name, None) or getattr(jobs, name)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    got = job(name)(spark, folder).toPandas()
    want = duck(folder, SQL[name])
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    assert same_rows(got, want), (normalise(got)[:3], normalise(want)[:3])
