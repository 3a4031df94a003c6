"""Reference queries: plain DuckDB SQL equivalents of the jobs, used to test their output.

Each package keeps its queries in a `sql` directory, one file per result. A query reads the source
tables as views of the same name, and may reference other queries by file name. The `<<name>>`
placeholder inlines a whole query, so its table references resolve in the enclosing scope.
"""

import re
from functools import cache
from pathlib import Path


@cache
def twin_files() -> dict[str, Path]:
    """Return the path of every reference query, keyed by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_equivalent_sql(name: str) -> str:
    """Return a reference query as a single statement, with its dependencies as CTEs."""
    return with_dependency_ctes(name, twin_files()[name].read_text(encoding="utf-8"))


def with_dependency_ctes(name: str, query: str) -> str:
    """Wrap a query in a CTE called `name`, preceded by the reference queries it depends on."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, sql: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if (
                dependency in twin_files()
                and dependency != cte_name
                and dependency not in ctes
            ):
                add_cte(
                    dependency, twin_files()[dependency].read_text(encoding="utf-8")
                )
        ctes[cte_name] = re.sub(
            r"<<(\w+)>>", lambda match: build_equivalent_sql(match[1]), sql
        )

    add_cte(name, query)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
