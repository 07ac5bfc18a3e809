"""Broadcast a model of bounded size so that each worker receives it once."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleWithCode:
    """Wrapper that unpickles to the wrapped value, even if its class cannot be imported."""

    def __init__(self, value: object) -> None:
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


def share[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object from this package along with its code, which a plain broadcast omits."""
    return spark.sparkContext.broadcast(_PickleWithCode(value))
