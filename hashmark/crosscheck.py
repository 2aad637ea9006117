"""Independent reference implementations of the queries, written in DuckDB SQL over the feed histories.

Each ``sql/<name>.sql`` file next to a query's code contains one SELECT. A ``-- uses: a, b`` line
declares the other files that it references as tables.
"""

import re
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlLibrary:
    """SQL files from this package and any additional folders, indexed by name."""

    def __init__(self, *folders: Path) -> None:
        paths = [
            path
            for folder in (Path(__file__).parent, *folders)
            for path in sorted(folder.rglob("*.sql"))
        ]
        self._texts = {
            path.stem: path.read_text(encoding="utf-8").strip() for path in paths
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Return the named query as a single statement, with its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]}\n)"
            for cte in dict.fromkeys(self._parts(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _parts(self, name: str) -> list[str]:
        dependencies = [
            cte.strip()
            for line in USES_PATTERN.findall(self._texts[name])
            for cte in line.split(",")
        ]
        return [
            *(cte for dependency in dependencies for cte in self._parts(dependency)),
            name,
        ]
