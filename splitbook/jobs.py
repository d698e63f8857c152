"""Registry of jobs, keyed by name.

A job is a public function in `plans` or `streaming` whose only positional parameters are `spark`
and `source`. New jobs are discovered automatically and picked up by the CLI and the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from splitbook import plans, streaming
from splitbook.plans import inputs
from splitbook.sources.csv_exports import load_exports

Job = Callable[..., DataFrame]


def _discover_jobs(package: ModuleType) -> Iterator[Job]:
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        module = importlib.import_module(module_info.name)
        if module is not inputs:
            yield from (
                value for value in vars(module).values() if _is_job(value, module)
            )


def _is_job(value: object, module: ModuleType) -> bool:
    return (
        inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not value.__name__.startswith("_")
        and inspect.getfullargspec(value).args == ["spark", "source"]
    )


JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (load_exports, *_discover_jobs(plans), *_discover_jobs(streaming))
}
