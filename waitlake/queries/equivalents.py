"""Independent DuckDB SQL implementations of the queries, used as references in tests.

Each query's SQL lives in ``sql/<query name>.sql`` next to its module. Common relations, such as
``clean_readings``, are defined once in ``sql/shared`` and prepended as CTEs to the statements that reference them.
"""

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql" / "shared"


def equivalent_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no exact expected result."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_relations(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def with_shared_relations(statement: str) -> str:
    """Prepend CTEs for the shared relations that ``statement`` depends on, directly or transitively."""
    shared_sql = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _SHARED_SQL_DIR.glob("*.sql")
    }

    def find_references(sql: str) -> list[str]:
        return sorted(
            shared_sql.keys() & set(re.findall(r"\b(?i:FROM|JOIN)\s+(\w+)", sql))
        )

    dependencies = {}
    pending = find_references(statement)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = find_references(shared_sql[name])
            pending += dependencies[name]
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{shared_sql[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
