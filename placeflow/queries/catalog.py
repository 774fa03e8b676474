"""Look up queries and their equivalent SQL by name."""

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
    packages = [
        f"{__package__}.{module.name}"
        for module in pkgutil.iter_modules([str(_QUERIES_DIR)])
        if module.ispkg
    ]
    return {
        name: query
        for package in packages
        for name, query in vars(importlib.import_module(package)).items()
        if inspect.isfunction(query)
        and query.__module__ == package
        and not name.startswith("_")
    }


def load_equivalent_sql(name: str) -> str | None:
    """Load the DuckDB statement in `<name>.sql`, if it exists, expanding `{other}` to `other.sql` as a subquery."""
    path = next(_QUERIES_DIR.glob(f"*/{name}.sql"), None)
    return path and re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"({load_equivalent_sql(match[1])})",
        path.read_text("utf-8"),
    )
