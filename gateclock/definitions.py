"""Reference SQL definitions of the queries, in DuckDB's dialect, used by the tests to verify the Spark jobs.

Each definition is a file `<package>/sql/<name>.sql`. A `-- uses: a, b` line declares the definitions it depends on.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_definition_names() -> set[str]:
    """Return the names of all SQL definitions, including shared CTEs."""
    return set(_SQL_FILES)


def sql_definition(name: str) -> str:
    """Build a self-contained statement for `name` over the input table views, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
