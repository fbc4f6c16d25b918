"""DuckDB SQL reference implementations of the queries, used to verify the Spark plans independently.

The statements in ``sql/`` assume default settings and input tables registered as views. They favour clarity and
correctness over scalability. A statement can select from another by its file name.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statement(name: str, *folders: Path) -> str:
    """Load the named statement from ``folders`` or ``sql/``, inlining its dependencies as CTEs."""
    files = {
        path.stem: path
        for folder in (SQL_FOLDER, *folders)
        for path in folder.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8").strip()
        for dependency in TABLE_NAME_PATTERN.findall(sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
