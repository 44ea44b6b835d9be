"""Registry of named queries and the independent DuckDB reference SQL for their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from driftline.plans import analysis, dashboard, detection, ingest, learning, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (ingest, detection, streams, dashboard, analysis, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_reference_sql(name: str) -> str | None:
    """Load and expand ``sql/<name>.sql``. Return None for a query with no SQL equivalent."""
    sql_file = _SQL_DIR / f"{name}.sql"
    return expand_sql(sql_file.read_text()) if sql_file.is_file() else None


def expand_sql(template: str) -> str:
    """Recursively replace each ``{{name}}`` include with the contents of ``sql/shared/<name>.sql``."""
    return _INCLUDE_PATTERN.sub(
        lambda m: expand_sql((_SQL_DIR / "shared" / f"{m[1]}.sql").read_text().strip()),
        template,
    )
