"""Reference DuckDB queries for the jobs that produce exact results.

Each query lives in the ``sql`` directory of its job's package. They favor clarity over
scalability, and the tests compare the Spark jobs' output against them.
"""

from importlib.resources import files

_PACKAGES = ("platewise.plans", "platewise.streaming")
_SHARED_VIEWS_FILE = "shared_views.sql"


def with_shared_views(query: str) -> str:
    """Prepend the definitions in ``shared_views.sql``, such as ``current_reviews``, to a query."""
    shared_sql = (files("platewise.plans") / "sql" / _SHARED_VIEWS_FILE).read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{query})"


def load_sql_definitions() -> dict[str, str]:
    """Return each job's full query by job name. Queries read views named after the input tables."""
    sql_files = [
        file for package in _PACKAGES for file in (files(package) / "sql").iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): with_shared_views(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(sql_files, key=lambda file: file.name)
        if file.name != _SHARED_VIEWS_FILE
    }
