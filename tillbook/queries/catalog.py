"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    audits,
    business,
    lake_files,
    lake_loads,
    mail_loads,
    mail_reading,
    predictions,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        lake_files,
        lake_loads,
        mail_reading,
        mail_loads,
        upkeep,
        audits,
        business,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
