"""Reference SQL definitions of the queries, for DuckDB.

Each ``sql/<query>.sql`` defines an expected result, favoring clarity over scalability, and the
tests compare the Spark output against it. A file may select from another one by name. ``{{name}}``
inlines a self-contained subquery instead, so it can be evaluated over shadowed input tables.
"""

import re
from pathlib import Path

_SQL_FILES = {
    file.stem: file for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_relation_names() -> list[str]:
    """Return the sorted names of all relations that have a SQL definition."""
    return sorted(_SQL_FILES)


def get_relation_sql(name: str) -> str:
    """Return a SQL statement that computes the named relation from the input tables."""
    return prepend_dependency_ctes(f"SELECT * FROM {name}")


def prepend_dependency_ctes(statement: str) -> str:
    """Return the statement with all the definitions it depends on prepended as CTEs."""
    cte_bodies: dict[str, str] = {}

    def resolve_references(sql: str) -> str:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _SQL_FILES and name not in cte_bodies:
                cte_bodies[name] = resolve_references(
                    _SQL_FILES[name].read_text(encoding="utf-8")
                )
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"({get_relation_sql(match[1])})", sql
        )

    main_query = f"SELECT * FROM ({resolve_references(statement)})"
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\n{main_query}" if ctes else main_query
