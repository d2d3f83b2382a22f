"""Objects that every task of a job reads."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Shared:
    """An object of bounded size, sent to each executor once and unpacked once per Python worker.

    Its caches live as long as the worker, so later tasks find them filled.
    """

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._sent = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get(self) -> Any:
        held = self._sent.value
        if "value" not in held:
            held["value"] = pickle.loads(held.pop("packed"))
        return held["value"]
