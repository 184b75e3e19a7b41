"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

JOB_MODULES = {
    "loads": "tillwright.plans.loads",
    "uploads": "tillwright.plans.uploads",
    "quality": "tillwright.plans.quality",
    "reports": "tillwright.plans.reports",
    "intelligence": "tillwright.plans.intelligence",
    "serving": "tillwright.plans.serving",
    "streaming": "tillwright.streaming",
}

Job = Callable[..., DataFrame]


@cache
def jobs_in(area: str) -> dict[str, Job]:
    """Return an area's public ``(spark, source, ...) -> DataFrame`` functions by name, in module order."""
    package = importlib.import_module(JOB_MODULES[area])
    module_infos = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def all_jobs() -> dict[str, Job]:
    return {name: job for area in JOB_MODULES for name, job in jobs_in(area).items()}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring as plain text."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return (
        takes_source
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )
