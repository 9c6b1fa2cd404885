"""Registry of built-in jobs: every ``run_<name>(spark, data_dir)`` function in the package, keyed by name.

A job reads the input tables from ``data_dir``, writes any files to the cluster's shared folder, and
returns a DataFrame.
"""

import importlib
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "marts", "quality", "reports", "models", "streaming")


@cache
def all_jobs() -> dict[str, Job]:
    jobs = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"tillhouse.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name.removeprefix("run_"): job
                for name, job in members.items()
                if name.startswith("run_")
            }
    return jobs
