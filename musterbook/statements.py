"""Reference SQL for each job's expected result, written for DuckDB and independent of the Spark plans.

A job's statement is stored in `sql/<job name>.sql` next to its module. A statement can reference another by
file name, as if it were a table; the dependency is included as a common table expression (CTE).
"""

import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.glob("**/sql/*.sql")
    }


def get_job_sql(job: Callable) -> str | None:
    """Return a job's self-contained SQL over the landed tables, or None if it has no deterministic result."""
    statements = _load_sql_statements()
    if job.__name__ not in statements:
        return None
    dependencies, unvisited = {}, [job.__name__]
    while unvisited:
        name = unvisited.pop()
        dependencies[name] = sorted(
            set(re.findall(r"(?:FROM|JOIN) (\w+)", statements[name]))
            & statements.keys()
        )
        unvisited += [
            dependency
            for dependency in dependencies[name]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{name} AS (\n{statements[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {job.__name__}"
