"""Catalog of all queries, keyed by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

import outlay.queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in the subpackages of `outlay.queries`, keyed by name."""
    modules = pkgutil.iter_modules(outlay.queries.__path__, "outlay.queries.")
    return {
        name: function
        for package_name in (module.name for module in modules if module.ispkg)
        for name, function in inspect.getmembers(
            import_module(package_name), inspect.isfunction
        )
        if function.__module__ == package_name
    }


def stores_results(query: Callable[..., DataFrame]) -> bool:
    """Return whether `query` is a job that takes an `output_dir`."""
    return "output_dir" in inspect.signature(query).parameters
