"""Every read-only job against its plain-SQL statement, on small and odd tables."""

from __future__ import annotations

import pytest

from stowage.plans import SQL_DIR, reference_sql, reports
from stowage.testing import duckdb_over, frames_equal, sql_result

STATED = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(reports, p.stem))


@pytest.mark.parametrize("name", STATED)
def test_matches_sql_small(spark, small_dir, name):
    got = getattr(reports, name)(spark, small_dir)
    ok, msg = frames_equal(got, sql_result(duckdb_over(small_dir), reference_sql(name)))
    assert ok, msg


@pytest.mark.parametrize("name", STATED)
def test_matches_sql_odd(spark, odd_dir, name):
    got = getattr(reports, name)(spark, odd_dir)
    ok, msg = frames_equal(got, sql_result(duckdb_over(odd_dir), reference_sql(name)))
    assert ok, msg
