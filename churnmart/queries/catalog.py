"""Query registry used by the CLI to look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from churnmart.queries import (
    accounts,
    behaviour,
    churn,
    legacy,
    merges,
    predictions,
    quality,
    star,
    streams,
    subscriptions,
    warehouse,
)

QUERY_MODULES = (
    quality,
    warehouse,
    merges,
    streams,
    star,
    accounts,
    churn,
    subscriptions,
    behaviour,
    predictions,
    legacy,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
