"""Load the DuckDB SQL reference queries that tests use to verify each job's output.

Each query is stored next to the job's code as ``<job>.sql``, reads the input tables by name and assumes the
job's default options. An ``{{other}}`` placeholder expands to the query in ``other.sql``.
"""

import re
from pathlib import Path


def load_expected_sql(*extra_dirs: Path) -> dict[str, str]:
    """Return the queries in this package and ``extra_dirs``, keyed by name, with placeholders expanded."""
    sql_files = (
        path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    )
    templates = {path.stem: path.read_text(encoding="utf-8") for path in sql_files}

    def render_query(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"({render_query(match[1])})",
            templates[name],
        )

    return {name: render_query(name) for name in sorted(templates)}
