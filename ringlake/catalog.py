"""Job discovery. A job is a public function whose first two parameters are `(spark, data_dir)`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("messages", "changelog", "plans", "streaming", "analytics", "models")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, ordered by package from upstream to downstream."""
    jobs = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"ringlake.{package_name}")
        for submodule in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(submodule.name)).values()
            jobs |= {
                member.__name__: member
                for member in members
                if _is_job(member, submodule.name)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
