"""Registry of jobs by name. A job is a public function whose first parameters are ``spark`` and ``source``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "loaders",
    "plans",
    "audits",
    "history",
    "analytics",
    "models",
    "streaming",
)


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    registry = {}
    for package in (
        importlib.import_module(f"rackledger.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source",
                ]
                if (
                    is_job
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    registry[name] = function
    return registry
