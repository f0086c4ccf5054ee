"""Reference SQL implementations of the jobs, run with DuckDB against a dataset's tables.

The queries are in each package's ``sql`` folder, share no logic with the Spark code, and favour clarity
over scalability. The tests compare each job's output with its reference query. A query can declare
dependencies on others in a first line of the form ``-- uses: name, name``.
"""

import re
from pathlib import Path


def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    header = re.match(r"-- uses: (.*)", _read_sql(name))
    direct_deps = header[1].split(", ") if header else []
    return [
        dep
        for direct_dep in direct_deps
        for dep in (*_resolve_dependencies(direct_dep), direct_dep)
    ]


def build_sql_definition(name: str) -> str:
    """Build the named query, including its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql(dep)})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})" if ctes else _read_sql(name)
    )
