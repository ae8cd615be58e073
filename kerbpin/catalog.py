"""Job registry and the reference SQL that defines each job's expected result."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages
from types import ModuleType

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("kerbpin.plans", "kerbpin.streaming")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the batch and streaming packages, keyed by name."""
    registry = {}
    for package in map(import_module, _JOB_PACKAGES):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            registry |= discover_jobs(import_module(module.name))
    return registry


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``module`` whose first parameters are ``(spark, input_dir)``."""
    return {
        name: member for name, member in vars(module).items() if _is_job(name, member)
    }


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]


@cache
def sql_files() -> dict[str, Path]:
    """Return the package's SQL files (job queries and shared subqueries), keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Load the DuckDB query in ``name.sql``, inlining ``other.sql`` as a subquery for each ``{{other}}``."""
    template = sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_sql(match[1])})", template)
