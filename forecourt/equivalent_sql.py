"""Equivalent DuckDB queries for validating job output on data that fits on one machine.

Each query is named after its job and stored in the ``sql`` directory next to the job's module. Queries read the
input tables by name, through the common table expressions in ``plans/sql/_views.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def get_equivalent_sql() -> dict[str, str]:
    """Return a self-contained query for each job that has one, keyed by job name."""
    views_sql = (_PACKAGE_DIR / "plans/sql/_views.sql").read_text()
    paths = sorted(
        path
        for folder in ("plans", "streaming")
        for path in _PACKAGE_DIR.glob(f"{folder}/sql/[a-z]*.sql")
    )
    return {
        path.stem: f"{views_sql}SELECT * FROM (\n{path.read_text()})" for path in paths
    }
