"""Registry of jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from isotherm.models import (
    clustering,
    completion,
    fixed_effects,
    forecasting,
    homogenization,
    infilling,
    regression,
)
from isotherm.plans import (
    audits,
    builds,
    climate,
    comparisons,
    curation,
    dashboards,
    exploration,
    extremes,
    geography,
    indicators,
    ingest,
    modeling,
    places,
    quality,
    revisions,
)
from isotherm.streaming import feed, loading

Job = Callable[..., DataFrame]

JOB_GROUPS = {
    "Loading and building": (ingest, modeling, curation, builds, places, revisions),
    "Audits and data quality": (audits, quality),
    "Reports": (exploration, comparisons, extremes, dashboards),
    "Analyses": (indicators, climate, geography),
    "Streams": (loading, feed),
    "Models": (clustering, regression, fixed_effects, forecasting),
    "Repairs by model": (homogenization, infilling, completion),
}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find public functions defined in the modules whose first parameters are (spark, data_dir)."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*[module for modules in JOB_GROUPS.values() for module in modules])
