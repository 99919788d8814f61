"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

``sql/<query>.sql`` reads each table through a view of the same name. A ``${name}`` placeholder expands to the common
table expressions in ``sql/shared/<name>.sql``. For results that contain generated IDs, estimates or predictions,
``sql/partial`` covers the rest of the result.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def _expand_placeholders(sql: str) -> str:
    """Recursively replace ``${name}`` placeholders with shared SQL fragments."""

    def load_shared_sql(match: re.Match) -> str:
        return _expand_placeholders(
            (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text("utf-8")
        ).strip()

    return re.sub(r"\$\{(\w+)\}", load_shared_sql, sql)


def load_all_statements() -> dict[str, str]:
    """Load the reference SQL for every query that has it, keyed by query name."""
    sql_files = sorted(
        (file for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): _expand_placeholders(file.read_text("utf-8"))
        for file in sql_files
    }


def load_partial_statement(name: str) -> str:
    """Load ``sql/partial/<name>.sql`` and expand its placeholders."""
    return _expand_placeholders(
        (_SQL_DIR / "partial" / f"{name}.sql").read_text("utf-8")
    )
