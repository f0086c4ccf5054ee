"""Discovery of the built-in jobs."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "collection",
    "ingest",
    "maintenance",
    "relational",
    "plans",
    "monitoring",
    "reports",
    "verification",
    "learning",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each area's ``jobs`` module by name. All take a session and a dataset path."""
    modules = (import_module(f"skyledger.{area}.jobs") for area in AREAS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
