"""Broadcast this package's objects without requiring the package to be installed on executors."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast ``value`` with its class definition. A regular broadcast only pickles the class by reference."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


def broadcast_pickled(spark: SparkSession, content: bytes) -> Broadcast:
    """Broadcast an object that a task serialized with ``cloudpickle``, without deserializing it on the driver."""
    return spark.sparkContext.broadcast(_PickledPayload(content))


class _PickledPayload:
    """Wrapper around pickled bytes that unpickles directly to the original object."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    def __reduce__(self) -> tuple[Callable[[bytes], object], tuple[bytes]]:
        return pickle.loads, (self._content,)
