"""Registry of jobs runnable by name: public functions that require only ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from civiclake.plans import refresh
from civiclake.plans.analytics import exports, history, parties, summaries, trends
from civiclake.plans.ingestion import alignment, apis, deputies, roster, staged_files
from civiclake.plans.learning import anomalies, forecast, likeness
from civiclake.plans.preparation import cleaning, conversions, layouts, links, relations
from civiclake.plans.quality import fetches, identity, raw_tables, validation
from civiclake.plans.warehouse import build, catalog, loads, merges, updates
from civiclake.streaming import party_figures, responses

Job = Callable[..., DataFrame]

_MODULES_BY_TOPIC = {
    "ingestion": (refresh, apis, roster, deputies, alignment, staged_files),
    "preparation": (cleaning, conversions, layouts, links, relations),
    "warehouse": (build, catalog, loads, merges, updates),
    "quality": (validation, fetches, raw_tables, identity),
    "analytics": (parties, summaries, trends, history, exports),
    "learning": (likeness, forecast, anomalies),
    "streaming": (responses, party_figures),
}


def jobs_by_topic() -> dict[str, dict[str, Job]]:
    """Return the jobs grouped by topic and keyed by function name."""
    return {
        topic: {
            name: function
            for module in modules
            for name, function in inspect.getmembers(module, inspect.isfunction)
            if function.__module__ == module.__name__ and _is_job(function)
        }
        for topic, modules in _MODULES_BY_TOPIC.items()
    }


def all_jobs() -> dict[str, Job]:
    return {
        name: job for jobs in jobs_by_topic().values() for name, job in jobs.items()
    }


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
