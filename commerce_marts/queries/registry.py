"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from commerce_marts import queries


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public queries that require only ``spark`` and ``data_dir``."""
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in (import_module(module_info.name) for module_info in module_infos)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    if function.__name__.startswith("_") or signature.return_annotation != "DataFrame":
        return False
    return required_params == ["spark", "data_dir"]
