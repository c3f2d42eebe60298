"""Registry of all archive queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from coldtrail.jobs import queries as jobs
from coldtrail.ml import queries as ml
from coldtrail.plans import queries as plans
from coldtrail.quality import queries as quality
from coldtrail.reports import queries as reports
from coldtrail.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, jobs, quality, reports, streaming, ml)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
