"""Independent, unoptimized reference implementations of each query in DuckDB SQL.

`sql/<name>.sql` is a single SELECT over the input tables. Leading `-- uses: a, b` lines declare
the other files it reads as tables. The test suite checks every query against its reference SQL.
"""

from __future__ import annotations

from importlib.resources import files

USES_DIRECTIVE = "-- uses:"

_SQL_DIR = files(__package__) / "sql"


def list_sql_names() -> list[str]:
    """Return the names of all SQL files, including those for intermediate results."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement with all its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        while sql.startswith(USES_DIRECTIVE):
            header, _, sql = sql.partition("\n")
            for dependency in header.removeprefix(USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
