"""Job discovery by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartcast.jobs import (
    features,
    inspection,
    labelling,
    loading,
    modelling,
    scoring,
    streams,
    upkeep,
)

JOB_MODULES = (
    loading,
    inspection,
    features,
    labelling,
    scoring,
    modelling,
    upkeep,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
