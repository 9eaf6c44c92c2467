"""Reference DuckDB SQL for validating Spark query results against a second engine.

Each query's SQL is stored next to its module, in ``sql/<function name>.sql``. It reads the archive's tables by name,
and may use the shared views in ``archive_views.sql`` and the two macros below, which DuckDB does not provide.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_MACROS = {
    "title_case": r"array_to_string([upper(w[1:1]) || w[2:] FOR w IN string_split(lower(\1), ' ')], ' ')",
    "real_day": r"if(\1 SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND \1 >= '0001', try_cast(\1 AS DATE), NULL)",
}


def expected_sql(query: Callable) -> str | None:
    """Return the query's reference SQL as a self-contained statement, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    views_sql = (
        Path(__file__).with_name("archive_views.sql").read_text(encoding="utf-8")
    )
    ctes: list[str] = []
    for name, body in reversed(
        re.findall(
            r"^CREATE VIEW (\w+) AS\n(.*?);$", views_sql, re.DOTALL | re.MULTILINE
        )
    ):
        if re.search(rf"\b{name}\b", "".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS (\n{body}\n)")
    if ctes:
        statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
    for name, expansion in _SQL_MACROS.items():
        statement = re.sub(rf"\b{name}\(([\w.]+)\)", expansion, statement)
    return statement
