"""Discover built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from footfall import models, plans, reports, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        name: function
        for module in _import_modules(plans, streaming, reports, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def _import_modules(*packages: ModuleType) -> Iterator[ModuleType]:
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters) == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation == "DataFrame"
