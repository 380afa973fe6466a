"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from epitide.plans import (
    accidents,
    climate,
    clinical,
    dashboard,
    decisions,
    features,
    forecasts,
    season,
    updates,
    warehouse,
)

_SURVEILLANCE_MODULES = (
    warehouse,
    dashboard,
    climate,
    features,
    forecasts,
    decisions,
    season,
    updates,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (*_SURVEILLANCE_MODULES, clinical, accidents)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and name[0] != "_"
}
