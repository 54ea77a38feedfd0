"""Plan discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tillgate.plans

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return every public function in this package that takes ``(spark, data_dir)``, sorted by name."""
    plans = {}
    for module_info in pkgutil.iter_modules(tillgate.plans.__path__, "tillgate.plans."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                plans[name] = function
    return dict(sorted(plans.items()))


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's DuckDB reference query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
