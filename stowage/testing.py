"""Helpers to compare a Spark result with a plain-SQL statement of it.

The comparison is a multiset difference computed inside DuckDB over Arrow
data, so results with millions of rows compare in seconds.  Doubles are
rounded to a fixed number of digits on both sides first.
"""

from __future__ import annotations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stowage.schema import ALL_SCHEMAS


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _rounded(con: duckdb.DuckDBPyConnection, view: str, digits: int) -> str:
    cols = con.execute(f"DESCRIBE {view}").fetchall()
    exprs = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        exprs.append(f"round({q}, {digits}) AS {q}" if typ in ("DOUBLE", "FLOAT") or typ.startswith("DECIMAL")
                     else q)
    return f"SELECT {', '.join(exprs)} FROM {view}"


def compare_arrow(got: pa.Table, expected: pa.Table, digits: int = 6) -> tuple[bool, str]:
    """Whether two tables hold the same multiset of rows (column names in order)."""
    if got.column_names != expected.column_names:
        return False, f"columns {got.column_names} != {expected.column_names}"
    if got.num_rows != expected.num_rows:
        return False, f"{got.num_rows} rows != {expected.num_rows} rows"
    con = duckdb.connect()
    con.register("got_t", got)
    con.register("exp_t", expected)
    a, b = _rounded(con, "got_t", digits), _rounded(con, "exp_t", digits)
    extra = con.execute(f"SELECT * FROM ({a} EXCEPT ALL {b}) LIMIT 3").fetchall()
    missing = con.execute(f"SELECT * FROM ({b} EXCEPT ALL {a}) LIMIT 3").fetchall()
    if extra or missing:
        return False, f"unexpected {extra}, missing {missing}"
    return True, "ok"


def frames_equal(spark_df: DataFrame, expected, digits: int = 6) -> tuple[bool, str]:
    """Whether a Spark result equals an expected Arrow table or pandas frame,
    ignoring row order."""
    got = spark_df.toArrow()
    if not isinstance(expected, pa.Table):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    return compare_arrow(got, expected, digits)


def sql_result(con: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    """Run a statement and return its rows as Arrow."""
    return con.sql(sql).to_arrow_table()
