"""Registry of the built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lulltrack.plans import estimates, lines, reports, sessions, streams, tables, timing

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (streams, sessions, lines, tables, timing, reports, estimates)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
