"""Send the Python code of pandas UDFs with the task instead of importing it on executors.

Functions of a module registered here are pickled by value, so executors
need pandas and NumPy but not this package on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
