"""Spark jobs that turn public legislative data into clean, validated analytical tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side Python functions by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
