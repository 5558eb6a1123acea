"""DuckDB SQL reference implementations of the exact queries, for validating results on small data.

The statements favour simplicity and are not designed to scale. Each file declares its
dependencies in a line that starts with ``-- uses:``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}


def build_statement(name: str) -> str:
    """Build the named statement with its dependencies as CTEs. It expects views named after the tables."""
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        sql_by_name.setdefault(cte_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
