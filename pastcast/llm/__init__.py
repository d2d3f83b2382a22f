"""Operators that prepare text collections for training language models."""

import sys

from pyspark import cloudpickle

# Executors receive the Python code of these operators with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
