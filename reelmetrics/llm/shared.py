"""Read-only objects that every Python worker needs, sent once and unpacked once a worker."""

from __future__ import annotations

from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Shared:
    """A broadcast that carries the code of its object's class too.

    Tasks that run in the same worker get the same object, so what it remembers stays useful.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._cell = spark.sparkContext.broadcast([cloudpickle.dumps(value)])

    @property
    def value(self) -> Any:
        cell = self._cell.value
        if isinstance(cell[0], bytes):
            cell[0] = cloudpickle.loads(cell[0])
        return cell[0]
