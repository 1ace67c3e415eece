"""Reference implementations of the queries in DuckDB SQL.

Each ``sql/NAME.sql`` file next to the queries contains one ``SELECT`` over the input tables. An
optional first line, ``-- uses: a, b``, declares dependencies on other files' results. ``${name}``
inlines another file's SQL so it can be applied to different rows. The tests compare the Spark
queries against these statements; the library never runs them.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.+)")
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_statements() -> dict[str, str]:
    """Return a self-contained statement for each SQL file, with transitive dependencies as CTEs."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    sql_by_name = {file.stem: file.read_text(encoding="utf-8") for file in files}
    dependencies = {name: _parse_dependencies(sql) for name, sql in sql_by_name.items()}
    order = list(TopologicalSorter(dependencies).static_order())

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: expand_includes(match[1]), sql_by_name[name]
        )

    cte_names, statements = {}, {}
    for name in order:
        cte_names[name] = {name}.union(*(cte_names[dep] for dep in dependencies[name]))
        ctes = [
            f"{cte} AS (\n{expand_includes(cte)})"
            for cte in order
            if cte in cte_names[name]
        ]
        statements[name] = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return statements


def _parse_dependencies(sql: str) -> list[str]:
    header = _USES_PATTERN.match(sql)
    return header[1].split(", ") if header else []
