"""Reference DuckDB queries for the corpus reports that can be expressed in SQL.

Each query reads a ``documents`` view and favors simplicity over scalability. The tests validate
the Spark operators against them.
"""

from importlib.resources import files


def load_sql_definition(report_name: str) -> str:
    """Load the reference SQL for the function named ``report_name`` in ``queries``."""
    return (files(__package__) / "sql" / f"{report_name}.sql").read_text(
        encoding="utf-8"
    )
