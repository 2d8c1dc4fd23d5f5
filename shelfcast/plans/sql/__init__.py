"""Reference queries in plain DuckDB SQL, used by the tests to verify the Spark plans.

Statements reference input tables by name. A statement that depends on others declares them on its
first line as ``-- uses: name, name``.
"""

from graphlib import TopologicalSorter
from importlib import resources

_USES_PREFIX = "-- uses:"


def statement(name: str) -> str:
    """Return the statement in ``<name>.sql`` with its transitive dependencies included as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _parse_dependencies(current)
        pending += dependencies[current]
    *cte_names, _ = TopologicalSorter(dependencies).static_order()
    if not cte_names:
        return _read_sql(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})"


def _parse_dependencies(name: str) -> list[str]:
    first_line = _read_sql(name).partition("\n")[0]
    if not first_line.startswith(_USES_PREFIX):
        return []
    return [part.strip() for part in first_line.removeprefix(_USES_PREFIX).split(",")]


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
