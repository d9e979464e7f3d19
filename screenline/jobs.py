"""Batch job discovery. A job is any public function in a job package taking ``(spark, data)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "forms",
    "quality",
    "patients",
    "indicators",
    "network",
    "models",
    "steps",
)


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch jobs by name. Jobs are detected by signature and need no registration."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"screenline.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for job_name, job in inspect.getmembers(module, inspect.isfunction):
                has_job_signature = list(inspect.signature(job).parameters)[:2] == [
                    "spark",
                    "data",
                ]
                if (
                    has_job_signature
                    and job.__module__ == module_info.name
                    and not job_name.startswith("_")
                ):
                    jobs[job_name] = job
    return jobs
