"""Queries that SQL can state exactly, compared with their reference SQL (run in DuckDB)."""

import collections
import datetime
import os

import duckdb
import pytest
from plyscrub.operators import runlog, shape

TABLES = ["game_moves", "ply_feed", "run_log", "sequence_rules"]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


def test_unfinished_parts_match_sql(spark, folder, con):
    from plyscrub.sources.tables import read_table

    got = collections.Counter(tuple(r) for r in runlog.unfinished_parts(
        read_table(spark, folder, "run_log"), read_table(spark, folder, "game_moves")).collect())
    assert got == collections.Counter(con.execute(runlog.UNFINISHED_PARTS_SQL).fetchall())
