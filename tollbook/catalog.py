"""Registry of named jobs and their reference SQL.

A job is a public function taking ``(spark, data_dir)`` in the ``jobs`` module of one of the packages below.
Where its result can be specified exactly, ``sql/<job>.sql`` in the same package holds a DuckDB reference
query, written for clarity rather than scale. The tests compare each job's output with that query's.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "lifecycle",
    "reporting",
    "billing",
    "dimensions",
    "customers",
    "streaming",
    "sketches",
    "models",
)

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def jobs() -> dict[str, Job]:
    modules = [
        importlib.import_module(f"tollbook.{package}.jobs") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql(name: str) -> str | None:
    """Return the named DuckDB query with each ``${other}`` include expanded as a subquery, or None if not found."""
    for package in PACKAGES:
        sql_file = files(f"tollbook.{package}") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return _INCLUDE_PATTERN.sub(
                lambda match: f"(\n{load_sql(match[1])})",
                sql_file.read_text(encoding="utf-8"),
            )
    return None
