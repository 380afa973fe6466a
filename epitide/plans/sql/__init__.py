"""Reference implementations of the plans in plain SQL (DuckDB dialect).

Each file holds one query, named after its result. The queries favour clarity over speed and
share no code with the plans, so tests can compare the two. A query reads the input tables and
the results of any dependencies declared on its first line as ``-- uses: a, b``.
"""

from __future__ import annotations

from importlib import resources

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the available queries."""
    filenames = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def _resolve_dependencies(name: str) -> dict[str, str]:
    query = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    first_line = query.partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    queries: dict[str, str] = {}
    for dependency in dependencies:
        queries |= _resolve_dependencies(dependency.strip())
    return {**queries, name: query}


def build_statement(name: str) -> str:
    """Build a self-contained statement for query ``name``, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{query})"
        for cte_name, query in _resolve_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
