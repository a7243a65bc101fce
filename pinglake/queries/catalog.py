"""Look up queries and their DuckDB reference SQL by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all query packages, keyed by name."""
    package_names = [
        info.name for info in pkgutil.iter_modules([str(_QUERIES_DIR)]) if info.ispkg
    ]
    modules = [
        importlib.import_module(f"{__package__}.{package_name}")
        for package_name in package_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_duckdb_sql(name: str) -> str | None:
    """Load ``<name>.sql``, expanding each ``{{other}}`` to a subquery from ``other.sql``. Return None if not found."""
    path = next(_QUERIES_DIR.glob(f"*/{name}.sql"), None)
    if path is None:
        return None
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_duckdb_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
