"""Jobs over a folder of tables, each a function of (SparkSession, folder)."""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The plain-SQL statement of what a job returns, used to test it."""
    return (SQL_DIR / f"{name}.sql").read_text()
