"""Every job with a SQL statement of its result returns what DuckDB computes from that SQL."""

from __future__ import annotations

import importlib
from pathlib import Path

import duckdb
import pytest

from tests.compare import assert_same_rows

SQL_DIR = Path(__file__).resolve().parent.parent / "moodring" / "jobs" / "sql"
JOB_MODULES = ["audits", "coins", "history", "index", "interest", "listings", "payloads", "series", "storage", "streams"]
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(importlib.import_module(f"moodring.jobs.{module}"), name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def duckdb_result(root: Path, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in root.glob("*.parquet"):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    return con.execute(sql).df()


def test_every_sql_statement_names_a_job():
    for name in CASES:
        assert job(name) is not None


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_its_sql(spark, data_dir, scale, name):
    root = data_dir / scale
    expected = duckdb_result(root, (SQL_DIR / f"{name}.sql").read_text())
    got = job(name)(spark, str(root)).toPandas()
    assert_same_rows(expected, got)
