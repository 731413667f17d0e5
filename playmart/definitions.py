"""Reference SQL definitions of the named queries.

Each package stores its definitions in its ``sql`` folder. They run on DuckDB against exported
tables and favor clarity over scalability; the tests compare the Spark results against them.
A ``{{name}}`` placeholder expands to another definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def read_sql_definition(name: str, *extra_roots: Path) -> str:
    """Read and expand ``<package>/sql/<name>.sql`` from this library or ``extra_roots``."""
    files = [
        file
        for root in (_PACKAGE_DIR, *extra_roots)
        for file in root.glob(f"*/sql/{name}.sql")
    ]
    if len(files) != 1:
        raise LookupError(f"{name} has {len(files)} SQL definitions")
    sql = files[0].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{read_sql_definition(match[1], *extra_roots)})",
        sql,
    )


def list_sql_definitions() -> list[str]:
    return sorted(file.stem for file in _PACKAGE_DIR.glob("*/sql/*.sql"))
