"""Discovery of job entry points that can be run by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from musterbook import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions in `plans` and `streaming` that take `(spark, path)` and return a DataFrame."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    sig = signature(function)
    return (
        list(sig.parameters)[:2] == ["spark", "path"]
        and sig.return_annotation is DataFrame
    )
