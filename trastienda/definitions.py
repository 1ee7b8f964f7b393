"""Reference implementations of each job in plain DuckDB SQL.

The queries live in the `sql` folder next to each job's code. They are written for clarity, not
for scale, and share no code with the Spark jobs, so tests can compare the two independently.
A query can reference any other by its file name, as if it were a table.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlDefinitions:
    """Registry of the SQL queries in this package and under any `extra_folders`."""

    def __init__(self, *extra_folders: Path) -> None:
        self._texts = {
            path.stem: path.read_text(encoding="utf-8")
            for folder in (Path(__file__).parent, *extra_folders)
            for path in folder.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build the query for `name`, with dependencies as CTEs so it reads only input tables."""
        dependencies: dict[str, list[str]] = {}
        pending = [name]
        while pending:
            cte = pending.pop()
            dependencies[cte] = sorted(
                set(_TABLE_NAME_PATTERN.findall(self._texts[cte])) & set(self._texts)
            )
            pending += [dep for dep in dependencies[cte] if dep not in dependencies]
        cte_order = TopologicalSorter(dependencies).static_order()
        cte_sql = ",\n".join(f"{cte} AS (\n{self._texts[cte]})" for cte in cte_order)
        return f"WITH {cte_sql}\nSELECT * FROM {name}"
