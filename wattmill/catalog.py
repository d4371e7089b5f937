"""Registry of job entry points, collected from each package's `jobs` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattmill.plans.carbon import jobs as carbon
from wattmill.plans.consumption import jobs as consumption
from wattmill.plans.flexibility import jobs as flexibility
from wattmill.plans.grid import jobs as grid
from wattmill.plans.landing import jobs as landing
from wattmill.plans.telemetry import jobs as telemetry
from wattmill.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        consumption,
        grid,
        landing,
        carbon,
        flexibility,
        telemetry,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
