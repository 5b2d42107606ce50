"""Serialize this package's Python helpers for executors that do not have it installed."""

from __future__ import annotations

import pickle
import sys
from typing import Any, TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_by_value(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object from a pickle-by-value module along with its class definition.

    A plain broadcast would require executors to import the class.
    """
    return spark.sparkContext.broadcast(_PickledPayload(value))


class _PickledPayload:
    def __init__(self, value: Any) -> None:
        self._content = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)
