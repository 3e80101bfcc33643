"""Built-in jobs over an archive directory. Each takes ``(spark, archive_dir)`` and returns a DataFrame.

Jobs that write output use a new directory under ``spark.checkpoint.dir``. Each module has a matching
``*_sql.py`` with equivalent DuckDB queries, which the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

TOPICS = ("stages", "catalog", "rasters", "geometry", "land_surface", "streams")


def jobs() -> dict[str, Callable]:
    """Return all built-in jobs, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
