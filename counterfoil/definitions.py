"""The plain SQL statements of what the jobs compute, which the tests run in DuckDB and compare with.

Each lies beside its job as ``<name>.sql``, and may select from the input tables and from the others.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text().strip()
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def list_definitions() -> list[str]:
    """The names that have a statement."""
    return list(_load_sql_statements())


def _resolve_dependencies(name: str) -> list[str]:
    used = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_statements()[name])
    earlier = [
        step
        for other in used
        if other in _load_sql_statements()
        for step in _resolve_dependencies(other)
    ]
    return list(dict.fromkeys([*earlier, name]))


def definition(name: str) -> str:
    """The statement of this name as one query that needs nothing but the input tables."""
    steps = ",\n".join(
        f"{step} AS (\n{_load_sql_statements()[step]}\n)"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {steps}\nSELECT * FROM {name}"
