"""Built-in jobs over a folder of Parquet log and control tables.

Each job takes ``(spark, folder)`` and returns a DataFrame. The input folder is never modified: jobs
that write to tables use copies in a scratch warehouse and read their results back from it. The
``as_of`` timestamp is fixed, so results are reproducible.

``sql/<job>.sql`` contains an equivalent DuckDB query that produces the job's expected result.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    jobs = {}
    for module in pkgutil.iter_modules(__path__):
        if module.name != "common":
            module_path = f"{__name__}.{module.name}"
            for name, function in inspect.getmembers(
                import_module(module_path), inspect.isfunction
            ):
                if function.__module__ == module_path and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def load_expected_sql(name: str) -> str:
    """Load the SQL for a job's expected result, expanding ``-- include x`` lines from ``sql/shared/x.sql``."""
    sql = files(__name__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: load_expected_sql(f"shared/{match[1]}"), sql
    )
