"""Reference implementations of the queries in DuckDB SQL, for validating results without Spark.

Each definition is a file in the ``sql`` folder next to the code it describes. It references the
input tables by name, and may reference other definitions the same way.
"""

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_sql_definition(name: str) -> str:
    """Return the named definition as one statement, with referenced definitions inlined as CTEs."""
    body = SQL_FILES[name].read_text(encoding="utf-8")
    relations = dict.fromkeys(re.findall(r"\b(?:FROM|JOIN) (\w+)", body))
    ctes = [
        f"{relation} AS (\n{load_sql_definition(relation)})"
        for relation in relations
        if relation in SQL_FILES
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})\n" if ctes else body
