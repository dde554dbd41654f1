"""Query discovery: find public functions whose required parameters are `spark` and `data_dir`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from varve import jobs, learning, plans, reports, streaming

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (plans, jobs, streaming, reports, learning)


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, ordered by module."""
    modules = [
        importlib.import_module(module_info.name)
        for package in PACKAGES
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _required_parameters(function) == ["spark", "data_dir"]
    }


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
