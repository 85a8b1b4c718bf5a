"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans.staging",
    "plans.loading",
    "plans.runlog",
    "plans.quality",
    "plans.identity",
    "plans.backups",
    "plans.monitoring",
    "plans.nightly",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Discover public functions in ``queries`` modules that require only ``(spark, data_dir)``."""
    queries = {}
    for package in QUERY_PACKAGES:
        module = import_module(f"tidyvault.{package}.queries")
        for name, member in vars(module).items():
            if not name.startswith("_") and _is_query(member):
                queries[name] = member
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
