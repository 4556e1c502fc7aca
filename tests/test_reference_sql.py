"""Jobs compared with independent DuckDB SQL over the sf0.01 tables."""

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest

from keyedlog import jobs

TABLES = ["records", "job_configs", "group_commits", "store_cells", "store_calls"]


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.01/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, data_dir, name):
    got = Counter(tuple(norm(x) for x in r) for r in getattr(jobs, name)(spark, f"{data_dir}/sf0.01").collect())
    exp = Counter(tuple(norm(x) for x in r) for r in duck.execute(jobs.REFERENCE_SQL[name]).fetchall())
    assert got == exp
