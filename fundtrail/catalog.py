"""Batch job discovery for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundtrail import plans

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public `fundtrail.plans` functions that take ``(spark, data_dir)``, by name, excluding readers."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if has_job_signature and not name.startswith(("_", "read_")):
                jobs[name] = function
    return dict(sorted(jobs.items()))
