"""Every job that has reference SQL returns the same rows as DuckDB over
the same stored tables (the small scale and the copy with odd rows)."""

import glob
import os
from datetime import datetime

import duckdb
import pytest

from colisten.plans import artists, discovery, library, quality, reference_sql, runstats, similarity

MODULES = [artists, similarity, quality, discovery, library, runstats]
SCALES = ["sf0.001", "odd"]


def plan_for(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def scale_dir(data_dir, scale):
    path = os.path.join(data_dir, scale)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


@pytest.fixture(scope="module")
def duck(data_dir):
    connections = {}
    for scale in SCALES:
        try:
            root = scale_dir(data_dir, scale)
        except pytest.skip.Exception:
            continue
        con = duckdb.connect()
        for path in glob.glob(os.path.join(root, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        connections[scale] = con
    return connections


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, data_dir, duck, name, scale):
    root = scale_dir(data_dir, scale)
    got = rows(plan_for(name)(spark, root).collect())
    expected = rows(duck[scale].sql(reference_sql.statement(name)).fetchall())
    assert got == expected
