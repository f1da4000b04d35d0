"""Discover the available queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snapflow import queries


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    modules = (importlib.import_module(module.name) for module in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
