"""DuckDB reference queries that the tests use to verify job output.

Each `.sql` file is stored next to its job and named after what it computes. Queries reference input tables
by name, and `{{name}}` expands to the query in `name.sql` as a subquery.
"""

import re
from pathlib import Path

SQL_ROOT = Path(__file__).parent


def read_statements(*roots: Path) -> dict[str, str]:
    """Return the SQL statements under `roots` (default: `SQL_ROOT`) keyed by name, with placeholders expanded."""
    templates = {
        path.stem: path.read_text()
        for root in roots or [SQL_ROOT]
        for path in root.rglob("*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in templates}
