"""Discover the library's queries and load their reference SQL, where available.

A query is a public function taking ``(spark, data_dir)``. Its reference SQL, in DuckDB's dialect,
is the file of the same name in its package's ``sql`` directory. A file can include another as a
subquery with a ``$name`` placeholder, such as ``$silver``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "streaming", "reports", "quality", "flights", "models")


def queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    registry = {}
    for package_name in _QUERY_PACKAGES:
        package = importlib.import_module(f"airtrace.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if inspect.isfunction(member) and not name.startswith("_"):
                    if list(inspect.signature(member).parameters)[:2] == [
                        "spark",
                        "data_dir",
                    ]:
                        registry[name] = member
    return registry


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return name in _load_sql_files()


def sql_for(name: str) -> str:
    """Return the expanded SQL for ``name``, which reads views named after the dataset's tables."""
    return expand_sql(_load_sql_files()[name])


def expand_sql(sql: str) -> str:
    """Replace each ``$name`` placeholder with that file's statement as a subquery."""
    template = Template(sql)
    subqueries = {name: f"(\n{sql_for(name)})" for name in template.get_identifiers()}
    return template.substitute(subqueries)


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (
        files("airtrace") / package / "sql"
        for package in ("operators", *_QUERY_PACKAGES)
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for entry in sql_dir.iterdir()
    }
