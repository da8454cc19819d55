"""Registry of named queries across all domains, used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotledger.plans.catalogue import queries as catalogue
from lotledger.plans.errors import queries as errors
from lotledger.plans.lineage import queries as lineage
from lotledger.plans.registry import queries as registry
from lotledger.plans.suppliers import queries as suppliers
from lotledger.plans.uploads import queries as uploads
from lotledger.streaming import queries as streaming


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the `queries` modules' public functions by name. Each takes (spark, data_dir)."""
    return {
        name: function
        for module in (
            errors,
            lineage,
            uploads,
            catalogue,
            registry,
            suppliers,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
