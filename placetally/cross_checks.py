"""DuckDB reference SQL for validating query results on small datasets.

Each statement is stored in the ``sql`` directory of its query's package and reads the input tables as views.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_DECODED_TABLES_SQL_PATH = _PACKAGE_DIR / "operators" / "sql" / "decoded_tables.sql"


def prepend_decoded_tables(statement: str) -> str:
    """Prepend the shared table definitions, such as ``counted_posts``, to a SQL statement."""
    return f"{_DECODED_TABLES_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"


def load_duckdb_statements() -> dict[str, str]:
    """Load all reference statements with the shared definitions prepended, keyed by query name."""
    paths = sorted(set(_PACKAGE_DIR.glob("*/sql/*.sql")) - {_DECODED_TABLES_SQL_PATH})
    return {
        path.stem: prepend_decoded_tables(path.read_text(encoding="utf-8"))
        for path in paths
    }
