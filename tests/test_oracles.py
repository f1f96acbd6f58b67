"""Rule-side jobs against independent SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from dimsync import jobs
from dimsync.oracles import ORACLE_SQL


def _norm(v):
    return tuple(tuple(x) if isinstance(x, list) else x for x in v)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_independent_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in ("change_messages", "rule_snapshot", "rule_messages", "dim_cells"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = sorted((_norm(r) for r in con.execute(ORACLE_SQL[name]).fetchall()), key=repr)
    got = sorted((_norm(r) for r in getattr(jobs, name)(spark, root).collect()), key=repr)
    assert got == want
