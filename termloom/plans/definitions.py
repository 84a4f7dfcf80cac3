"""What the jobs return, stated as DuckDB SQL over the input tables.

The SQL is written to be obviously right, with dense grids and pairwise joins that the jobs avoid, and the tests
compare the two. Each ``NAME.sql`` file holds one SELECT, which may use other files by their names as tables.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def build_sql_statement(name: str) -> str:
    """One self-contained statement for ``NAME.sql``, with everything that it builds on."""
    steps: dict[str, str] = {}

    def add(step: str) -> None:
        text = SQL_FILES[step].read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if table in SQL_FILES and table not in steps:
                add(table)
        steps[step] = text

    add(name)
    return (
        "WITH "
        + ",\n".join(f"{step} AS (\n{text})" for step, text in steps.items())
        + f"\nSELECT * FROM {name}"
    )
