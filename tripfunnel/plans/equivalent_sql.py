"""Reference DuckDB SQL for the job outputs, run against views named after the input tables.

The queries favor readability over scalability, so they can serve as specifications.
Each file declares its dependencies in a ``-- uses: a, b`` line. Writing ``a=c`` there substitutes
file ``c`` for ``a`` in all subsequent CTEs.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def build_query(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, file_stem: str) -> None:
        if cte_name in ctes:
            return
        sql = SQL_FILES[file_stem].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                alias, _, replacement = dependency.partition("=")
                add_cte(alias, replacement or alias)
        ctes[cte_name] = sql

    add_cte(name, name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
