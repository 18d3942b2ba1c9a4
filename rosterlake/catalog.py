"""Registry of named queries over an extract, and their reference SQL.

Each query's SQL is in `<name>.sql` next to its module, uses the DuckDB dialect and assumes default
arguments. It favors clarity over performance, and the tests compare its result with the query's.
"""

import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_QUERY_PACKAGES = (
    "staff",
    "leave",
    "conduct",
    "streaming",
    "quality",
    "models",
    "plans",
)
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function taking `(spark, data_dir)` as a query that can be run by name."""
    _queries[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, keyed by name."""
    for subpackage in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules([str(_PACKAGE_DIR / subpackage)]):
            importlib.import_module(f"{__package__}.{subpackage}.{module.name}")
    return dict(sorted(_queries.items()))


def sql_files() -> dict[str, Path]:
    """Return the SQL file paths for queries and shared views, keyed by name."""
    return {path.stem: path for path in _PACKAGE_DIR.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Return a self-contained SQL statement with its `-- uses:` dependencies inlined as CTEs."""
    files = sql_files()
    views: dict[str, str] = {}

    def add_view(view: str) -> None:
        sql = files[view].read_text(encoding="utf-8")
        for dep in re.findall(
            r"\w+", "".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        ):
            add_view(dep)
        views.setdefault(view, sql)

    add_view(name)
    ctes = ",\n".join(f"{view} AS (\n{sql})" for view, sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
