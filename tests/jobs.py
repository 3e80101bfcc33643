"""Discover the built-in jobs and their reference SQL."""

import importlib
import importlib.util

from scenelake.queries import jobs

JOBS = jobs()


def _find_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


REFERENCE_SQL = {name: sql for name in JOBS if (sql := _find_reference_sql(name))}
