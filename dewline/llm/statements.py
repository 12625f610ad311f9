"""Independent DuckDB SQL reference implementations of the exact corpus queries."""

from pathlib import Path


def get_sql_statements() -> dict[str, str]:
    """Return the available reference SQL by query name. The SQL expects input tables as views."""
    files = Path(__file__).with_name("sql").glob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}
