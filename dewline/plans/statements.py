"""Load the independent DuckDB SQL reference implementations stored alongside the queries.

Each statement expects the extract's tables to be registered as views with the same names. To
include another statement as a subquery, write its name in double braces.
"""

import functools
import re
from pathlib import Path


def statement(name: str) -> str:
    """Return the SQL in ``<name>.sql`` with subquery placeholders expanded."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists. Approximate and model-based queries have no SQL."""
    return name in _find_sql_files()


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
