"""Registry of the reports and jobs available to the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from netcord import models, plans, streaming


def _find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in the job packages that take `spark` and `source` first."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


JOBS = _find_jobs()
