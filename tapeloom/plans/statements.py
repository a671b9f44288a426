"""Load the DuckDB statements in `sql/`, the plain SQL equivalents of the queries with the same names."""

import re
from importlib.resources import files

SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, including the shared CTEs."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Return the SQL for `name`, with the dependencies from its `-- uses:` lines included as CTEs.

    `uses: x as y` substitutes `x` for `y` in all subsequent dependencies.
    """
    ctes: dict[str, str] = {}
    _add_cte(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _add_cte(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    sql = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency, _, alias in (
            entry.partition(" as ") for entry in line.split(", ")
        ):
            _add_cte(dependency, ctes)
            if alias:
                ctes[alias] = f"SELECT * FROM {dependency}\n"
    ctes[name] = sql
