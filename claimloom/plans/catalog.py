"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from claimloom.plans import (
    claims,
    enrollment,
    incremental,
    loads,
    models,
    nightly,
    reporting,
    rosters,
    stays,
    streams,
    warehouse,
)
from claimloom.plans.steps import claims as claim_steps
from claimloom.plans.steps import enrollment as enrollment_steps
from claimloom.plans.steps import reporting as reporting_steps
from claimloom.plans.steps import rosters as roster_steps
from claimloom.plans.steps import stays as stay_steps

JOB_MODULES = (
    loads,
    claims,
    rosters,
    enrollment,
    stays,
    reporting,
    warehouse,
    incremental,
    streams,
    models,
    nightly,
)
STEP_MODULES = (
    claim_steps,
    roster_steps,
    enrollment_steps,
    stay_steps,
    reporting_steps,
)

LOCATION_ARGS = {
    "data_dir": "folder of <table>.parquet inputs or of loaded tables, or catalog:<database>",
    "csv_path": "CSV file or folder of them",
    "database": "database of the Spark catalog to publish the results in",
}


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take ``spark`` followed by one of ``LOCATION_ARGS``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        in (["spark", arg] for arg in LOCATION_ARGS)
    }
